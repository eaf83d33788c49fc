WITH clean AS ({clean_events}),
signed_in AS (FROM ({typed_users of clean}) WHERE user_type = 'Authenticated')
SELECT
    ha_user_id, count(*) AS nevents, count(DISTINCT unique_visitor_id) AS n_visitors,
    count(DISTINCT (browser, os)) FILTER (browser != '' AND os != '') AS n_devices,
    count(*) FILTER (device_type = 'mobile') AS n_mobile,
    count(*) FILTER (device_type = 'desktop') AS n_desktop,
    min(time) AS first_seen, max(time) AS last_seen,
    first(country ORDER BY in_country DESC, country) AS main_country
FROM (
    SELECT *, count(*) OVER (PARTITION BY ha_user_id, country) AS in_country
    FROM ({typed_devices of signed_in})
)
GROUP BY ha_user_id
