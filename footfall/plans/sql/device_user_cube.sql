WITH labelled AS (
    SELECT
        unique_visitor_id,
        coalesce(year(time) || 'Q' || quarter(time), 'Unknown') AS q,
        coalesce(device_type, 'unknown') AS d,
        coalesce(user_type, 'Unauthenticated') AS u
    FROM wh_facts
    LEFT JOIN wh_times times ON times.id = event_date_key
    LEFT JOIN ({typed_devices of wh_devices}) devices ON devices.id = device_key
    LEFT JOIN ({typed_users of wh_users}) users ON users.id = ha_user_key
)
SELECT
    coalesce(q, 'ALL') AS quarter, coalesce(d, 'ALL') AS device_type,
    coalesce(u, 'ALL') AS user_type,
    count(*) AS nevents, count(DISTINCT unique_visitor_id) AS n_visitors
FROM labelled
GROUP BY CUBE (q, d, u)
HAVING nevents > 0
