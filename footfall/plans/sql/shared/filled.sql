-- The distinct rows of {source} with country, device and user filled in, before any is deleted.
WITH distinct_rows AS (SELECT DISTINCT * EXCLUDE (batch_id) FROM {source}),
marked AS ({annotated of distinct_rows}),
first_devices AS (
    SELECT DISTINCT ON (unique_visitor_id) unique_visitor_id, browser, os
    FROM marked WHERE has_browser AND has_os ORDER BY time, browser, os
),
first_users AS (
    SELECT DISTINCT ON (unique_visitor_id) unique_visitor_id, user_id
    FROM marked WHERE user_id IS NOT NULL ORDER BY time, user_id
),
completed AS (
    SELECT
        m.event, m.time, m.unique_visitor_id,
        coalesce(m.user_id, u.user_id, '') AS ha_user_id,
        if(m.has_browser, m.browser, coalesce(d.browser, '')) AS browser,
        if(m.has_os, m.os, coalesce(d.os, '')) AS os,
        coalesce(s.country, 'Unknown') AS country,
        s.country IS NULL AS no_country,
        d.os IS NOT NULL AND NOT (m.has_browser AND m.has_os) AS device_filled,
        m.user_id IS NULL AND u.user_id IS NOT NULL AS was_filled
    FROM marked m
    LEFT JOIN first_devices d USING (unique_visitor_id)
    LEFT JOIN first_users u USING (unique_visitor_id)
    LEFT JOIN ({spellings}) s ON s.spelling = lower(m.country_code)
)
SELECT
    *,
    first(ha_user_id) OVER (PARTITION BY unique_visitor_id ORDER BY time DESC, ha_user_id DESC)
        AS kept_user_id,
    count(DISTINCT ha_user_id) OVER (PARTITION BY unique_visitor_id) > 1 AS in_conflict
FROM completed
