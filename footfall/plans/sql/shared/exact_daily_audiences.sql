-- Rows, visitors and users per day and event name, which the daily estimates approach.
SELECT
    time::DATE AS date, event, count(*) AS n_rows,
    count(DISTINCT unique_visitor_id) AS n_visitors, count(DISTINCT user_id) AS n_users
FROM ({annotated of raw_stage})
GROUP BY ALL
