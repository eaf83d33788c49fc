-- The pairs of visitors that share an account.
WITH links AS (
    SELECT DISTINCT unique_visitor_id, user_id FROM ({annotated of raw_stage})
    WHERE trim(user_id, '0') != ''
)
SELECT a.unique_visitor_id AS here, b.unique_visitor_id AS there, user_id
FROM links a JOIN links b USING (user_id)
