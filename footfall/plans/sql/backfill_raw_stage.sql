SELECT
    batch_id, event, time, unique_visitor_id,
    coalesce(ha_user_id, '') AS ha_user_id, coalesce(browser, '') AS browser,
    coalesce(os, '') AS os,
    country_code
FROM raw_events JOIN ({day_slices}) ON time BETWEEN slice_start AND slice_end
