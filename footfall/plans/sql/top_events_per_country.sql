SELECT
    country,
    (row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, event))::INTEGER AS place,
    event, count(*) AS nevents, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM ({placed_facts})
GROUP BY country, event
QUALIFY place <= 5
