-- Every five-minute slice of the days that the landing table covers.
SELECT
    slice_start,
    slice_start + INTERVAL 5 MINUTE AS slice_end,
    strftime(slice_start, '%Y-%m-%d %H:%M:%S::') || strftime(slice_end, '%Y-%m-%d %H:%M:%S')
        AS timeperiod,
    strftime(slice_start, '%Y%m%dT%H%M%S_') || strftime(slice_end, '%Y%m%dT%H%M%S') AS batch_id
FROM (
    SELECT unnest(range(min(time)::DATE, max(time)::DATE + 1, INTERVAL 5 MINUTE)) AS slice_start
    FROM raw_events
)
