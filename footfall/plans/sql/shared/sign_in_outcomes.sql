-- The visitors that the sign-in model scores, with the label from which it learns.
SELECT unique_visitor_id, bool_or(identified) AS signed_in
FROM (
    SELECT event, time, unique_visitor_id, count(user_id) > 0 AS identified
    FROM ({annotated of raw_stage}) GROUP BY ALL
)
GROUP BY unique_visitor_id
HAVING list(identified ORDER BY time, event)[:3] = [false, false, false]
