WITH RECURSIVE pairs AS ({visitor_hops}),
reachable(unique_visitor_id, other) AS (
    SELECT unique_visitor_id, unique_visitor_id FROM raw_stage
    UNION
    SELECT unique_visitor_id, there FROM reachable JOIN pairs ON here = other
)
SELECT
    unique_visitor_id, min(other) AS component,
    count(DISTINCT other) AS n_visitors, count(DISTINCT user_id) AS n_users
FROM reachable LEFT JOIN pairs ON here = other
GROUP BY unique_visitor_id
