SELECT
    ha_user_id AS raw_user_id, user_id, count(*) AS n_rows,
    if(user_id IS NULL, NULL, count(*) OVER (PARTITION BY user_id)) AS n_spellings
FROM ({annotated of raw_stage})
GROUP BY ha_user_id, user_id
