-- The delays of the valid feed lines of each hour of arrival, in seconds and ascending.
SELECT
    date_trunc('hour', received_at) AS hour_start,
    list_sort(list((epoch_us(received_at) - epoch_us(time)) / 1e6)) AS delays
FROM ({feed_lines})
WHERE reason IS NULL
GROUP BY ALL
