-- The distinct events of {source} with the number of their session.
SELECT
    event, time, unique_visitor_id,
    (sum(opens) OVER (PARTITION BY unique_visitor_id ORDER BY time, event))::BIGINT
        AS session_number
FROM (
    SELECT *, if(time <= lag(time) OVER in_order + INTERVAL 30 MINUTE, 0, 1) AS opens
    FROM (SELECT DISTINCT event, time, unique_visitor_id FROM {source})
    WINDOW in_order AS (PARTITION BY unique_visitor_id ORDER BY time, event)
)
