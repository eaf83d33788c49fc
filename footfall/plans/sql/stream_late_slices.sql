SELECT
    slice_start,
    strftime(slice_start, '%Y-%m-%d %H:%M:%S::') || strftime(slice_end, '%Y-%m-%d %H:%M:%S')
        AS timeperiod,
    count(*) AS n_lines, count(*) FILTER (received_at > slice_end) AS n_late,
    max(received_at) AS refetch_after
FROM (
    SELECT
        received_at, time_bucket(INTERVAL 5 MINUTE, time) AS slice_start,
        slice_start + INTERVAL 5 MINUTE AS slice_end
    FROM ({feed_lines}) WHERE reason IS NULL
)
GROUP BY slice_start, slice_end
HAVING n_late > 0
