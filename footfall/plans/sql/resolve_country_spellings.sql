SELECT
    coalesce(r.country_code, '') AS country_code, country, matched_on,
    count(*) AS n_rows, count(DISTINCT unique_visitor_id) AS n_visitors
FROM raw_stage r LEFT JOIN ({spellings}) ON spelling = lower(coalesce(r.country_code, ''))
GROUP BY ALL
