SELECT event, time, unique_visitor_id, ha_user_id, browser, os, country_code
FROM ({feed_lines})
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY event, time, unique_visitor_id ORDER BY line_id) = 1
