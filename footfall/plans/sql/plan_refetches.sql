WITH ranges AS (FROM ({fetches}) WHERE start_time < end_time),
span AS (SELECT min(start_time) AS first, max(end_time) AS last FROM ranges),
candidates AS (
    SELECT endpoint_id, (SELECT first FROM span) AS gap_start FROM ranges
    UNION
    SELECT endpoint_id, end_time FROM ranges WHERE is_good
),
gaps AS (
    SELECT *, coalesce(
        (
            SELECT min(start_time) FROM ranges r
            WHERE is_good AND r.endpoint_id = c.endpoint_id AND end_time > gap_start
        ),
        (SELECT last FROM span)
    ) AS gap_end
    FROM candidates c
)
SELECT
    *,
    strftime(gap_start, '%Y-%m-%d %H:%M:%S::') || strftime(gap_end, '%Y-%m-%d %H:%M:%S')
        AS timeperiod,
    (
        SELECT count(*) FROM ranges r
        WHERE r.endpoint_id = g.endpoint_id AND start_time < gap_end AND end_time > gap_start
    ) AS n_failed
FROM gaps g
WHERE gap_start < gap_end
