WITH times AS (SELECT id, min(id) OVER (PARTITION BY time) AS survivor FROM wh_times),
devices AS (SELECT id, min(id) OVER (PARTITION BY browser, os) AS survivor FROM wh_devices)
SELECT
    event, coalesce(t.survivor, f.event_date_key) AS event_date_key, unique_visitor_id,
    ha_user_key, location_key, coalesce(d.survivor, f.device_key) AS device_key
FROM wh_facts f LEFT JOIN times t ON t.id = f.event_date_key
LEFT JOIN devices d ON d.id = f.device_key
QUALIFY row_number() OVER (
    PARTITION BY event, coalesce(t.survivor, f.event_date_key), unique_visitor_id
    ORDER BY f.event_date_key
) = 1
