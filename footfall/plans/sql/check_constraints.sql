SELECT 'wh_facts' AS table_name, 'not_null' AS rule, count(*) AS violations FROM wh_facts
    WHERE event IS NULL OR event_date_key IS NULL OR unique_visitor_id IS NULL
        OR location_key IS NULL
UNION ALL SELECT 'wh_times', 'not_null', count(*) FROM wh_times WHERE id IS NULL OR time IS NULL
UNION ALL SELECT 'wh_users', 'not_null', count(*) FROM wh_users
    WHERE id IS NULL OR ha_user_id IS NULL
UNION ALL SELECT 'wh_devices', 'not_null', count(*) FROM wh_devices
    WHERE id IS NULL OR browser IS NULL OR os IS NULL
UNION ALL SELECT 'wh_locations', 'not_null', count(*) FROM wh_locations
    WHERE id IS NULL OR country IS NULL
UNION ALL SELECT 'wh_facts', 'primary_key',
    count(*) - count(DISTINCT (event, event_date_key, unique_visitor_id)) FROM wh_facts
UNION ALL SELECT 'wh_times', 'primary_key', count(*) - count(DISTINCT id) FROM wh_times
UNION ALL SELECT 'wh_users', 'primary_key', count(*) - count(DISTINCT id) FROM wh_users
UNION ALL SELECT 'wh_devices', 'primary_key', count(*) - count(DISTINCT id) FROM wh_devices
UNION ALL SELECT 'wh_locations', 'primary_key', count(*) - count(DISTINCT id) FROM wh_locations
UNION ALL SELECT 'wh_times', 'natural_key', count(*) - count(DISTINCT time) FROM wh_times
UNION ALL SELECT 'wh_users', 'natural_key', count(*) - count(DISTINCT ha_user_id) FROM wh_users
UNION ALL SELECT 'wh_devices', 'natural_key', count(*) - count(DISTINCT (browser, os))
    FROM wh_devices
UNION ALL SELECT 'wh_locations', 'natural_key', count(*) - count(DISTINCT country) FROM wh_locations
UNION ALL SELECT 'wh_facts', 'length', count(*) FROM wh_facts
    WHERE length(event) > 36 OR length(unique_visitor_id) > 64
UNION ALL SELECT 'wh_users', 'length', count(*) FROM wh_users WHERE length(ha_user_id) > 36
UNION ALL SELECT 'wh_devices', 'length', count(*) FROM wh_devices
    WHERE length(browser) > 128 OR length(os) > 64
UNION ALL SELECT 'wh_locations', 'length', count(*) FROM wh_locations WHERE length(country) > 256
UNION ALL SELECT 'wh_facts', 'fk_event_date_key', count(event_date_key)
    FROM wh_facts ANTI JOIN wh_times ON id = event_date_key
UNION ALL SELECT 'wh_facts', 'fk_ha_user_key', count(ha_user_key)
    FROM wh_facts ANTI JOIN wh_users ON id = ha_user_key
UNION ALL SELECT 'wh_facts', 'fk_location_key', count(location_key)
    FROM wh_facts ANTI JOIN wh_locations ON id = location_key
UNION ALL SELECT 'wh_facts', 'fk_device_key', count(device_key)
    FROM wh_facts ANTI JOIN wh_devices ON id = device_key
