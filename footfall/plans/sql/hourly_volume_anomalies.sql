WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(time)), max(time), INTERVAL 1 HOUR))
        AS hour_start
    FROM raw_stage
),
volumes AS (
    SELECT hour_start,
        count(DISTINCT (event, time, unique_visitor_id)) FILTER (time IS NOT NULL) AS nevents
    FROM hours LEFT JOIN raw_stage ON date_trunc('hour', time) = hour_start GROUP BY hour_start
)
SELECT
    v.hour_start, v.nevents, median(b.nevents) AS expected,
    CASE
        WHEN expected IS NULL THEN 'no_baseline'
        WHEN v.nevents > 3 * expected THEN 'spike'
        WHEN 3 * v.nevents < expected THEN 'drop'
        ELSE 'normal'
    END AS verdict
FROM volumes v
LEFT JOIN volumes b
    ON hour(b.hour_start) = hour(v.hour_start)
        AND v.hour_start::DATE - b.hour_start::DATE BETWEEN 1 AND 7
GROUP BY v.hour_start, v.nevents
