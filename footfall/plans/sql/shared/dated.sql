-- The rows of {source} with the calendar attributes of their time.
WITH years AS (SELECT DISTINCT year(time) + unnest([0, 1]) AS y FROM {source}),
fixed AS (
    SELECT make_date(y, m, d) AS date
    FROM years
    JOIN (VALUES (1, 1, 0), (6, 19, 2021), (7, 4, 0), (11, 11, 0), (12, 25, 0)) f(m, d, since)
        ON y >= since
),
days AS (
    SELECT unnest(range(make_date(y, 1, 1), make_date(y + 1, 1, 1), INTERVAL 1 DAY))::DATE AS date
    FROM years
),
holidays AS (
    SELECT date + CASE dayname(date) WHEN 'Saturday' THEN -1 WHEN 'Sunday' THEN 1 ELSE 0 END
    FROM fixed
    UNION
    SELECT date FROM days
    WHERE (month(date), dayname(date), (day(date) + 6) // 7) IN (
            (2, 'Monday', 3), (9, 'Monday', 1), (10, 'Monday', 2), (11, 'Thursday', 4)
        )
        OR ((month(date), dayname(date), (day(date) + 6) // 7) = (1, 'Monday', 3)
            AND year(date) >= 1986)
        OR (month(date) = 5 AND dayname(date) = 'Monday' AND month(date + 7) = 6)
)
SELECT
    *,
    time::DATE AS date,
    monthname(time) AS month,
    time::DATE IN (FROM holidays) AS is_holiday,
    year(time)::INTEGER AS year,
    year(time) || 'Q' || quarter(time) AS quarter,
    dayname(time) AS day
FROM {source}
