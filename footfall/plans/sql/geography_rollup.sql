WITH facts AS (
    SELECT f.*, coalesce(continent, 'Unknown') AS continent
    FROM ({placed_facts}) f LEFT JOIN countries USING (country)
),
totals AS (
    SELECT
        level, continent, country, count(*) AS nevents,
        count(DISTINCT unique_visitor_id) AS n_visitors, count(DISTINCT ha_user_key) AS n_users
    FROM (
        SELECT 'country' AS level, * FROM facts
        UNION ALL SELECT 'continent', * REPLACE ('ALL' AS country) FROM facts
        UNION ALL SELECT 'total', * REPLACE ('ALL' AS country, 'ALL' AS continent) FROM facts
    )
    GROUP BY ALL
)
SELECT t.*, t.nevents / above.nevents AS share
FROM totals t
JOIN totals above
    ON above.level = if(t.level = 'country', 'continent', 'total')
    AND above.continent = if(t.level = 'country', t.continent, 'ALL')
