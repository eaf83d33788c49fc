SELECT DISTINCT event, time, unique_visitor_id, ha_user_id, browser, os, country_code
FROM ({feed_lines})
WHERE reason IS NULL
