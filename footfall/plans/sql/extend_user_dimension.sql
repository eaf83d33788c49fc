WITH used AS (SELECT id FROM wh_users UNION ALL SELECT ha_user_key FROM wh_facts)
SELECT id, ha_user_id, false AS is_new FROM wh_users
UNION ALL
SELECT
    (SELECT coalesce(max(id), 0) FROM used) + row_number() OVER (ORDER BY min(time), ha_user_id),
    ha_user_id,
    true
FROM ({clean_events})
WHERE ha_user_id != '' AND ha_user_id NOT IN (SELECT ha_user_id FROM wh_users)
GROUP BY ha_user_id
