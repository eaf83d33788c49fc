SELECT event, time, unique_visitor_id, ha_user_id, browser, os, country, kept_user_id, was_filled
FROM ({filled of raw_stage})
WHERE ha_user_id != kept_user_id
