WITH first_users AS (
    SELECT DISTINCT ON (unique_visitor_id) unique_visitor_id, ha_user_key, ha_user_id
    FROM wh_facts JOIN wh_users u ON u.id = ha_user_key JOIN wh_times t ON t.id = event_date_key
    ORDER BY time, ha_user_id, ha_user_key
)
SELECT event, event_date_key, unique_visitor_id, u.ha_user_key, u.ha_user_id
FROM wh_facts f JOIN first_users u USING (unique_visitor_id)
WHERE f.ha_user_key IS NULL
