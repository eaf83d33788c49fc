SELECT
    event, time, unique_visitor_id,
    CASE
        WHEN count(s.event) = 0 THEN 'missing'
        WHEN count(e.event) = 0 THEN 'extra'
        WHEN bool_or(
            s.ha_user_id != coalesce(e.ha_user_id, '') OR s.browser != coalesce(e.browser, '')
            OR s.os != coalesce(e.os, '')
            OR coalesce(s.country_code, '') != coalesce(e.country_code, '')
        ) THEN 'different'
    END AS finding,
    count(s.event) AS n_staged
FROM raw_stage s FULL JOIN raw_events e USING (event, time, unique_visitor_id)
WHERE time BETWEEN (SELECT min(time) FROM raw_stage) AND (SELECT max(time) FROM raw_stage)
    AND time BETWEEN (SELECT min(time) FROM raw_events) AND (SELECT max(time) FROM raw_events)
GROUP BY ALL
HAVING finding IS NOT NULL
