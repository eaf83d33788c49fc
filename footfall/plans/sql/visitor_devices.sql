SELECT
    unique_visitor_id,
    first(a.browser ORDER BY time, a.browser, a.os) FILTER (has_browser AND has_os) AS browser,
    first(a.os ORDER BY time, a.browser, a.os) FILTER (has_browser AND has_os) AS os,
    count(DISTINCT (a.browser, a.os)) FILTER (has_browser AND has_os) AS n_devices,
    count(*) FILTER (has_browser != has_os) AS n_half_rows,
    count(*) FILTER (NOT has_browser AND NOT has_os) AS n_blank_rows
FROM ({annotated of raw_stage}) a
GROUP BY unique_visitor_id
