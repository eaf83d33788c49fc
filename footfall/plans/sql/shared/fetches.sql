-- The fetches with a readable range, and whether each is good.
SELECT
    fetch_id, endpoint_id, timeperiod, fetched_at,
    try_strptime(left(timeperiod, 19), '%Y-%m-%d %H:%M:%S') AS start_time,
    try_strptime(right(timeperiod, 19), '%Y-%m-%d %H:%M:%S') AS end_time,
    if(json_valid(body), body, 'null')::JSON AS document,
    coalesce(status = 200, false) AND json_type(document) = 'OBJECT' AS is_good
FROM api_responses
WHERE regexp_full_match(timeperiod,
    '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d::\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
    AND start_time IS NOT NULL AND end_time IS NOT NULL
