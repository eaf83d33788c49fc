WITH ranges AS (
    SELECT DISTINCT
        try_strptime(left(batch_id, 15), '%Y%m%dT%H%M%S') AS start_time,
        try_strptime(right(batch_id, 15), '%Y%m%dT%H%M%S') AS end_time
    FROM raw_stage
    WHERE regexp_full_match(batch_id, '\d{8}T\d{6}_\d{8}T\d{6}')
        AND start_time IS NOT NULL AND end_time IS NOT NULL
)
SELECT
    slice_start, batch_id,
    if(slice_start < (SELECT max(end_time) FROM ranges), 'gap', 'new') AS reason,
    n_fetched AS n_rows
FROM ({tumbling_slices}) ANTI JOIN ranges ON start_time <= slice_start AND slice_end <= end_time
