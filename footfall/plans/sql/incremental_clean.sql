WITH earlier AS (FROM raw_stage WHERE time::DATE < (SELECT max(time)::DATE FROM raw_stage))
SELECT * EXCLUDE (copies), sum(copies)::BIGINT AS delta
FROM (
    SELECT *, 1 AS copies FROM ({clean_events})
    UNION ALL
    SELECT *, -1 FROM ({cleaned of earlier})
)
GROUP BY ALL
HAVING delta != 0
