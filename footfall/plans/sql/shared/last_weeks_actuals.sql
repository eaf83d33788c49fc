-- The daily events of the last four weeks, for the countries with earlier facts.
WITH facts AS ({timed_facts}),
horizon AS (SELECT max(date) - unnest(range(28))::INTEGER AS date FROM facts),
grid AS (
    SELECT DISTINCT country, unnest((SELECT list(date) FROM horizon)) AS date
    FROM facts f WHERE f.date < (SELECT min(date) FROM horizon)
)
SELECT country, date, count(event) AS actual
FROM grid LEFT JOIN facts USING (country, date)
GROUP BY ALL
