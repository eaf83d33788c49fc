WITH offered AS (
    SELECT event, time, unique_visitor_id, ha_user_id, browser, os, country_code
    FROM ({feed_lines})
    WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY event, time, unique_visitor_id ORDER BY received_at DESC, line_id DESC
    ) = 1
)
SELECT *, 'inserted' AS outcome
FROM offered ANTI JOIN raw_events USING (event, time, unique_visitor_id)
UNION ALL
SELECT *, 'updated' FROM (FROM offered EXCEPT FROM raw_events)
SEMI JOIN raw_events USING (event, time, unique_visitor_id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM offered INTERSECT FROM raw_events)
UNION ALL
SELECT *, 'unchanged' FROM raw_events ANTI JOIN offered USING (event, time, unique_visitor_id)
