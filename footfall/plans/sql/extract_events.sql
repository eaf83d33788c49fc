SELECT
    endpoint_id,
    strftime(start_time, '%Y%m%dT%H%M%S_') || strftime(end_time, '%Y%m%dT%H%M%S') AS batch_id,
    event, time, unique_visitor_id,
    coalesce(ha_user_id, '') AS ha_user_id, coalesce(browser, '') AS browser,
    coalesce(os, '') AS os,
    country_code
FROM ({fetched_events})
QUALIFY rank()
    OVER (PARTITION BY endpoint_id, timeperiod ORDER BY fetched_at DESC, fetch_id DESC) = 1
