WITH facts AS (
    SELECT country, event, date_trunc('month', date)::DATE AS month_start FROM ({timed_facts})
),
grid AS (
    SELECT country, unnest(
        generate_series(min(month_start), (SELECT max(month_start) FROM facts), INTERVAL 1 MONTH)
    )::DATE AS month_start
    FROM facts GROUP BY country
)
SELECT
    *,
    (sum(nevents) OVER history)::BIGINT AS running_total,
    (nevents - lag(nevents) OVER history) / nullif(lag(nevents) OVER history, 0) AS growth
FROM (
    SELECT country, month_start, count(event) AS nevents
    FROM grid LEFT JOIN facts USING (country, month_start) GROUP BY ALL
)
WINDOW history AS (PARTITION BY country ORDER BY month_start)
