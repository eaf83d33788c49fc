WITH facts AS (
    SELECT country, ha_user_id FROM wh_facts
    LEFT JOIN wh_locations l ON l.id = location_key LEFT JOIN wh_users u ON u.id = ha_user_key
)
FROM ({report of facts})
