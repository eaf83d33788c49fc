SELECT
    r.endpoint_id, date_trunc('hour', r.fetched_at) AS hour_start, count(*) AS n_fetches,
    count(*) FILTER (is_good IS NULL) AS n_bad_timeperiod,
    count(*) FILTER (NOT is_good AND status IS DISTINCT FROM 200) AS n_bad_status,
    count(*) FILTER (NOT is_good AND status = 200) AS n_bad_body,
    count(*) FILTER (is_good AND n_usable IS NULL) AS n_empty,
    coalesce(sum(n_usable), 0)::BIGINT AS nevents,
    coalesce(sum(json_array_length(document, '$.data')) FILTER (is_good), 0)::BIGINT - nevents
        AS n_skipped
FROM api_responses r
LEFT JOIN ({fetches}) USING (fetch_id)
LEFT JOIN (SELECT fetch_id, count(*) AS n_usable FROM ({fetched_events}) GROUP BY ALL)
    USING (fetch_id)
GROUP BY r.endpoint_id, hour_start
