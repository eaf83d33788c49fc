WITH marked AS ({annotated of raw_stage}),
events AS (SELECT event, time, unique_visitor_id, max(user_id) AS own FROM marked GROUP BY ALL),
known AS (
    SELECT unique_visitor_id, time AS known_at, max(user_id) AS carried
    FROM marked WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT
    event, time, e.unique_visitor_id, coalesce(own, carried) AS user_id,
    CASE WHEN own IS NOT NULL THEN 'own' WHEN carried IS NOT NULL THEN 'carried' ELSE 'none' END
        AS source,
    known_at
FROM events e ASOF LEFT JOIN known k
    ON k.unique_visitor_id = e.unique_visitor_id AND time >= known_at
