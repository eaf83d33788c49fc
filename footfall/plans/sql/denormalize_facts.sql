SELECT
    event, event_date_key, unique_visitor_id, time, date, day, month, quarter, year, is_holiday,
    ha_user_id, coalesce(user_type, 'Unauthenticated') AS user_type, browser, os, device_type,
    l.country,
    if(l.id IS NULL, NULL, coalesce(continent, 'Unknown')) AS continent,
    coalesce(official_name, l.country) AS official_country_name
FROM wh_facts
LEFT JOIN ({dated of wh_times}) t ON t.id = event_date_key
LEFT JOIN ({typed_users of wh_users}) u ON u.id = ha_user_key
LEFT JOIN ({typed_devices of wh_devices}) d ON d.id = device_key
LEFT JOIN wh_locations l ON l.id = location_key
LEFT JOIN countries c ON c.country = l.country
