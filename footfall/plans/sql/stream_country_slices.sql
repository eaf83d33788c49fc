SELECT
    time_bucket(INTERVAL 5 MINUTE, time) AS slice_start, coalesce(s.country, 'Unknown') AS country,
    count(*) AS nevents
FROM raw_events LEFT JOIN ({spellings}) s ON spelling = lower(country_code)
GROUP BY ALL
