-- The rows of {source} that survive cleaning.
SELECT event, time, unique_visitor_id, ha_user_id, browser, os, country
FROM ({filled of {source}})
WHERE ha_user_id = kept_user_id
