WITH facts AS ({timed_facts}),
span AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS time FROM facts),
grid AS (
    SELECT
        date,
        if(is_holiday, 'Holiday', day) AS day_type,
        unnest((SELECT list(DISTINCT country) FROM facts)) AS country
    FROM ({dated of span})
)
SELECT
    country, day_type, count(DISTINCT date) AS n_days, count(event) AS nevents,
    nevents / n_days AS events_per_day
FROM grid LEFT JOIN facts USING (country, date)
GROUP BY country, day_type
