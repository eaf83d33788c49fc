WITH refetched AS (
    SELECT
        endpoint_id, timeperiod, count(*) AS n_fetches,
        first(fetch_id ORDER BY fetched_at, fetch_id) AS first_id,
        last(fetch_id ORDER BY fetched_at, fetch_id) AS last_id
    FROM ({fetches}) WHERE is_good GROUP BY ALL HAVING n_fetches > 1
),
contents AS (
    SELECT fetch_id,
        list(DISTINCT to_json([event, time::VARCHAR, unique_visitor_id])::VARCHAR) AS events
    FROM ({fetched_events}) GROUP BY fetch_id
),
compared AS (
    SELECT r.*, coalesce(f.events, []) AS earlier, coalesce(l.events, []) AS later
    FROM refetched r
    LEFT JOIN contents f ON f.fetch_id = first_id LEFT JOIN contents l ON l.fetch_id = last_id
)
SELECT
    endpoint_id, timeperiod, n_fetches, len(earlier) AS n_first, len(later) AS n_last,
    len(later) - len(list_intersect(earlier, later)) AS n_added,
    len(earlier) - len(list_intersect(earlier, later)) AS n_removed
FROM compared
