WITH RECURSIVE pairs AS ({visitor_hops}),
visitors AS (
    SELECT unique_visitor_id,
        first(country ORDER BY time, country) FILTER (country IS NOT NULL) AS own
    FROM raw_stage LEFT JOIN ({spellings}) ON spelling = lower(country_code)
    GROUP BY unique_visitor_id
),
spread(unique_visitor_id, country, hops) USING KEY (unique_visitor_id) AS (
    SELECT unique_visitor_id, own, 0 FROM visitors WHERE own IS NOT NULL
    UNION ALL
    SELECT there, min(country), min(hops) + 1
    FROM spread JOIN pairs ON here = unique_visitor_id
    WHERE there NOT IN (SELECT unique_visitor_id FROM recurring.spread)
    GROUP BY there
)
SELECT unique_visitor_id, country, hops FROM visitors LEFT JOIN spread USING (unique_visitor_id)
