SELECT
    unique_visitor_id, count(*) AS nevents,
    count(DISTINCT date_trunc('hour', time)) AS n_active_hours,
    max(ahead) AS peak_events, first(time ORDER BY ahead DESC, time) AS peak_start
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY unique_visitor_id ORDER BY epoch_us(time)
        RANGE BETWEEN CURRENT ROW AND 299999999 FOLLOWING
    ) AS ahead
    FROM (SELECT DISTINCT event, time, unique_visitor_id FROM raw_stage)
)
GROUP BY unique_visitor_id
