WITH marked AS ({annotated of raw_stage}),
ends AS (
    SELECT
        unique_visitor_id,
        first(user_id ORDER BY time, user_id) AS first_user_id,
        last(user_id ORDER BY time, user_id) AS latest_user_id
    FROM marked WHERE user_id IS NOT NULL GROUP BY unique_visitor_id
)
SELECT
    unique_visitor_id, first_user_id, latest_user_id,
    last(coalesce(user_id, first_user_id) ORDER BY time, coalesce(user_id, first_user_id))
        AS kept_user_id,
    count(DISTINCT user_id) AS n_user_ids
FROM marked LEFT JOIN ends USING (unique_visitor_id)
GROUP BY ALL
