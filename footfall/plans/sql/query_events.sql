SELECT
    request, event, time, unique_visitor_id,
    json_object(
        'event', event,
        'properties', json_object(
            'time', strftime(time, '%Y-%m-%d %H:%M:%S.%f'),
            'unique_visitor_id', unique_visitor_id,
            'ha_user_id', ha_user_id,
            'browser', browser,
            'os', os,
            'country_code', country_code
        )
    )::VARCHAR AS envelope
FROM raw_events
JOIN (VALUES ('name'), ('period'), ('both'), ('all')) r(request)
    ON (request IN ('period', 'all') OR event = 'search')
    AND (request IN ('name', 'all') OR time BETWEEN '2022-01-17' AND '2022-01-18')
