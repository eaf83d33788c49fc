SELECT
    first_date, count(*) AS n_visitors, count(*) FILTER (wait = 0) AS n_at_once,
    count(*) FILTER (wait > 0) AS n_later, count(*) FILTER (wait IS NULL) AS n_never,
    quantile_cont(wait, 0.5) FILTER (wait > 0) AS median_wait,
    quantile_cont(wait, 0.9) FILTER (wait > 0) AS p90_wait
FROM (
    SELECT
        min(time)::DATE AS first_date,
        (epoch_us(min(time) FILTER (user_id IS NOT NULL)) - epoch_us(min(time))) / 1e6 AS wait
    FROM ({annotated of raw_stage}) GROUP BY unique_visitor_id
)
GROUP BY first_date
