SELECT
    event, time, unique_visitor_id, event_date_key, ha_user_key, location_key, device_key,
    (event_date_key IS NULL)::INTEGER + (location_key IS NULL)::INTEGER
        + (ha_user_key IS NULL AND ha_user_id != '')::INTEGER
        + (device_key IS NULL AND browser != '' AND os != '')::INTEGER AS n_missing
FROM (
    SELECT
        *,
        (SELECT min(id) FROM wh_times t WHERE t.time = c.time) AS event_date_key,
        (SELECT min(id) FROM wh_users u WHERE u.ha_user_id = nullif(c.ha_user_id, ''))
            AS ha_user_key,
        (SELECT min(id) FROM wh_locations l WHERE l.country = c.country) AS location_key,
        (
            SELECT min(id) FROM wh_devices d
            WHERE d.browser = nullif(c.browser, '') AND d.os = nullif(c.os, '')
        ) AS device_key
    FROM ({clean_events}) c
)
