SELECT
    unique_visitor_id, session_number, min(time) AS start_time, max(time) AS end_time,
    count(*) AS nevents,
    first(event ORDER BY time, event) AS entry_event, last(event ORDER BY time, event) AS exit_event
FROM ({sessioned of raw_stage})
GROUP BY ALL
