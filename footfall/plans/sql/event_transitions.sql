SELECT
    event, next_event, count(*) AS n_transitions, count(*) / any_value(nevents) AS probability,
    avg(epoch_us(next_time) - epoch_us(time)) / 1e6 AS mean_gap_seconds
FROM (
    SELECT
        *, lead(event) OVER in_session AS next_event, lead(time) OVER in_session AS next_time,
        count(*) OVER (PARTITION BY event) AS nevents
    FROM ({sessioned of raw_stage})
    WINDOW in_session AS (PARTITION BY unique_visitor_id, session_number ORDER BY time, event)
)
WHERE next_event IS NOT NULL
GROUP BY event, next_event
