SELECT request_id,
    count(*) FILTER (time IS NOT NULL AND coalesce(event_name, '') IN ('', event)) AS nevents
FROM api_requests JOIN ({parse_timeperiods}) USING (request_id)
LEFT JOIN raw_events
    ON time BETWEEN coalesce(start_time, '-infinity') AND coalesce(end_time, 'infinity')
WHERE outcome IN ('valid', 'no_filter')
GROUP BY request_id
