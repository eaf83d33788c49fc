WITH staged AS ({backfill_raw_stage}), clean AS ({cleaned of staged})
SELECT 'raw' AS dataset, count(*) AS n_rows FROM staged
UNION ALL SELECT 'preprocess', count(*) FROM clean
UNION ALL SELECT 'device_details', count(DISTINCT (browser, os)) FROM clean
    WHERE '' NOT IN (browser, os)
UNION ALL SELECT 'users', count(DISTINCT ha_user_id) FROM clean WHERE ha_user_id != ''
UNION ALL SELECT 'locations', count(DISTINCT country) FROM clean
UNION ALL SELECT 'event_date', count(DISTINCT time) FROM clean
UNION ALL SELECT 'fact_events', count(DISTINCT (event, time, unique_visitor_id)) FROM clean
UNION ALL SELECT 'report', count(*) FROM ({full_refresh})
