WITH sightings AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY unique_visitor_id ORDER BY time, user_id)
            - row_number() OVER (PARTITION BY unique_visitor_id, user_id ORDER BY time) AS run
    FROM (SELECT DISTINCT unique_visitor_id, time, user_id FROM ({annotated of raw_stage}))
    WHERE user_id IS NOT NULL
)
SELECT
    unique_visitor_id, row_number() OVER in_order AS version, user_id,
    min(time) AS valid_from, lead(min(time)) OVER in_order AS valid_to, count(*) AS n_sightings
FROM sightings
GROUP BY unique_visitor_id, user_id, run
WINDOW in_order AS (PARTITION BY unique_visitor_id ORDER BY min(time), user_id)
