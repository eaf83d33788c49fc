SELECT row_number() OVER (ORDER BY ha_user_id) AS id, ha_user_id
FROM (SELECT DISTINCT ha_user_id FROM ({clean_events}) WHERE ha_user_id != '')
