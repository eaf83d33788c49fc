SELECT
    date, n_raw, n_raw - count(*) AS n_repeats,
    count(*) FILTER (no_country) AS n_unknown_country,
    count(*) FILTER (device_filled) AS n_device_filled,
    count(*) FILTER (was_filled) AS n_user_filled,
    count(*) FILTER (in_conflict) AS n_conflict,
    count(*) FILTER (ha_user_id != kept_user_id) AS n_deleted,
    count(*) FILTER (ha_user_id = kept_user_id) AS n_clean
FROM (SELECT time::DATE AS date, count(*) AS n_raw FROM raw_stage GROUP BY ALL)
JOIN ({filled of raw_stage}) ON time::DATE = date
GROUP BY date, n_raw
