WITH cut AS (
    SELECT request_id, timeperiod, list_transform(
        string_split(timeperiod, '::'),
        lambda piece: if(
            regexp_full_match(piece, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:[0-5]?\d')
                AND piece NOT LIKE '0000%',
            try_strptime(piece, '%Y-%m-%d %H:%M:%S'),
            NULL
        )
    ) AS bounds
    FROM api_requests
)
SELECT
    request_id,
    CASE
        WHEN coalesce(timeperiod, '') = '' THEN 'no_filter'
        WHEN len(bounds) != 2 THEN 'bad_separator'
        WHEN bounds[1] IS NULL THEN 'bad_start'
        WHEN bounds[2] IS NULL THEN 'bad_end'
        ELSE 'valid'
    END AS outcome,
    if(outcome = 'valid', bounds[1], NULL) AS start_time,
    if(outcome = 'valid', bounds[2], NULL) AS end_time,
    strftime(start_time, '%Y%m%dT%H%M%S_') || strftime(end_time, '%Y%m%dT%H%M%S') AS batch_id
FROM cut
