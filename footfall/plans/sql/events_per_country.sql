SELECT country, count(*) AS nevents,
    row_number() OVER (ORDER BY count(*) DESC, country) - 1 AS row_num
FROM ({clean_events})
GROUP BY country
