SELECT
    row_number() OVER (ORDER BY country) AS id,
    country,
    coalesce(continent, 'Unknown') AS continent,
    coalesce(official_name, country) AS official_country_name
FROM (SELECT DISTINCT country FROM ({clean_events})) LEFT JOIN countries USING (country)
