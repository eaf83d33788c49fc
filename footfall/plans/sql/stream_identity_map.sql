SELECT
    unique_visitor_id, first_user_id, latest_user_id, n_user_ids > 1 AS has_conflict,
    browser, os, last_seen
FROM ({visitor_identity_map})
JOIN ({visitor_devices}) USING (unique_visitor_id)
JOIN (SELECT unique_visitor_id, max(time) AS last_seen FROM raw_stage GROUP BY ALL)
    USING (unique_visitor_id)
