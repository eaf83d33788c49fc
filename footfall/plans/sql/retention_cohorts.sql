WITH weeks AS (
    SELECT DISTINCT unique_visitor_id, date_trunc('week', date)::DATE AS week FROM ({timed_facts})
),
chances AS (
    SELECT
        unique_visitor_id, min(week) AS cohort_week,
        unnest(generate_series(0, ((SELECT max(week) FROM weeks) - min(week)) // 7))::INTEGER
            AS weeks_later
    FROM weeks GROUP BY unique_visitor_id
)
SELECT
    cohort_week, weeks_later, count(*) AS cohort_size, count(week) AS n_active,
    n_active / cohort_size AS retention
FROM chances c
LEFT JOIN weeks w
    ON w.unique_visitor_id = c.unique_visitor_id AND week = cohort_week + 7 * weeks_later
GROUP BY cohort_week, weeks_later
