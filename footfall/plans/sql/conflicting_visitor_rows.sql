SELECT
    event, time, unique_visitor_id, ha_user_id, browser, os, country,
    ha_user_id != kept_user_id AS is_stale
FROM ({filled of raw_stage})
WHERE in_conflict
