WITH facts AS ({timed_facts}),
days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM facts
)
SELECT
    d.date,
    count(DISTINCT unique_visitor_id) FILTER (f.date = d.date) AS visitors_1d,
    count(DISTINCT unique_visitor_id) FILTER (f.date > d.date - 7) AS visitors_7d,
    count(DISTINCT unique_visitor_id) AS visitors_28d,
    count(DISTINCT ha_user_key) FILTER (f.date = d.date) AS users_1d,
    count(DISTINCT ha_user_key) FILTER (f.date > d.date - 7) AS users_7d,
    count(DISTINCT ha_user_key) AS users_28d
FROM days d LEFT JOIN facts f ON f.date BETWEEN d.date - 27 AND d.date
GROUP BY d.date
