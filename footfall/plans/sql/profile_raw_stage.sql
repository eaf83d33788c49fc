SELECT
    time::DATE AS date, column_name, count(*) AS n_rows,
    count(*) - count(text) AS n_null,
    count(*) FILTER (regexp_full_match(text, '[\t-\r\x{85}\pZ]*')) AS n_blank,
    count(DISTINCT text) AS n_distinct,
    count(*) FILTER (length(text) > declared) AS n_too_long,
    max(length(text))::INTEGER AS max_length
FROM (
    SELECT time, 'event' AS column_name, event AS text, 36 AS declared FROM raw_stage
    UNION ALL SELECT time, 'unique_visitor_id', unique_visitor_id, 64 FROM raw_stage
    UNION ALL SELECT time, 'ha_user_id', ha_user_id, 36 FROM raw_stage
    UNION ALL SELECT time, 'browser', browser, 128 FROM raw_stage
    UNION ALL SELECT time, 'os', os, 64 FROM raw_stage
    UNION ALL SELECT time, 'country_code', country_code, 256 FROM raw_stage
)
GROUP BY ALL
