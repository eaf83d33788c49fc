SELECT column_name, coalesce(text, '') AS key_value, count(*) AS approx_rows
FROM raw_stage
UNPIVOT INCLUDE NULLS (text FOR column_name IN (unique_visitor_id, ha_user_id, country_code))
GROUP BY ALL
HAVING 1000 * count(*) >= (SELECT count(*) FROM raw_stage)
