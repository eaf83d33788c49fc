WITH fact_events AS (FROM wh_facts),
users AS (FROM wh_users),
device_details AS ({typed_devices of wh_devices}),
event_date AS ({dated of wh_times}),
locations AS (
    SELECT
        id, country, coalesce(continent, 'Unknown') AS continent,
        coalesce(official_name, country) AS official_country_name
    FROM wh_locations LEFT JOIN countries USING (country)
)
SELECT
    table_name, column_name,
    CASE
        WHEN column_name = 'id' OR ends_with(column_name, '_key') THEN 'bigint'
        WHEN column_name = 'time' THEN 'timestamp_ntz'
        WHEN column_name = 'date' THEN 'date'
        WHEN column_name = 'is_holiday' THEN 'boolean'
        WHEN column_name = 'year' THEN 'int'
        ELSE 'string'
    END AS data_type,
    n_rows, n_null, n_distinct
FROM (
    FROM ({column_counts of fact_events})
    UNION ALL FROM ({column_counts of users})
    UNION ALL FROM ({column_counts of device_details})
    UNION ALL FROM ({column_counts of event_date})
    UNION ALL FROM ({column_counts of locations})
)
