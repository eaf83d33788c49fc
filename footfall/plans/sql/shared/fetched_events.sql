-- The usable events of every good fetch.
WITH envelopes AS (
    SELECT * EXCLUDE (document), unnest(json_extract(document, '$.data[*]')) AS envelope
    FROM ({fetches}) WHERE is_good
)
SELECT * FROM ({unwrapped of envelopes})
WHERE event IS NOT NULL AND unique_visitor_id IS NOT NULL AND time IS NOT NULL
