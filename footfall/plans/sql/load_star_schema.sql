SELECT f.*, t.id AS event_date_key, u.id AS ha_user_key, l.id AS location_key, d.id AS device_key
FROM ({fact_values of raw_stage}) f
LEFT JOIN ({dim_event_date}) t USING (time)
LEFT JOIN ({dim_users}) u USING (ha_user_id)
LEFT JOIN ({dim_locations}) l USING (country)
LEFT JOIN ({dim_device_details}) d USING (browser, os)
