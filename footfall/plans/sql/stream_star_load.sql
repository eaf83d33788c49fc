SELECT
    event, time, unique_visitor_id, user_id AS ha_user_id,
    if(has_browser AND has_os, browser, NULL) AS browser,
    if(has_browser AND has_os, os, NULL) AS os,
    coalesce(country, 'Unknown') AS country
FROM ({annotated of raw_events}) LEFT JOIN ({spellings}) ON spelling = lower(country_code)
