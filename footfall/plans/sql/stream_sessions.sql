SELECT unique_visitor_id, min(time) AS start_time, max(time) AS end_time, count(*) AS nevents
FROM ({sessioned of raw_events})
GROUP BY unique_visitor_id, session_number
