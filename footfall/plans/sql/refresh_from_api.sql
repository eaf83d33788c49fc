WITH staged AS (SELECT * EXCLUDE (endpoint_id) FROM ({extract_events})),
facts AS ({fact_values of staged})
FROM ({report of facts})
