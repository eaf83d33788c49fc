-- Every line of the feed with its event columns and the reason why it is invalid, if it is.
WITH documents AS (
    SELECT *, if(json_valid(payload), payload, 'null')::JSON AS envelope FROM event_feed
),
typed AS (SELECT *, json_type(envelope) = 'OBJECT' AS is_object FROM documents)
SELECT
    *,
    CASE
        WHEN NOT is_object THEN 'not_json_object'
        WHEN event IS NULL THEN 'missing_event'
        WHEN unique_visitor_id IS NULL THEN 'missing_visitor'
        WHEN time_text IS NULL THEN 'missing_time'
        WHEN time IS NULL THEN 'bad_time'
    END AS reason
FROM ({unwrapped of typed})
