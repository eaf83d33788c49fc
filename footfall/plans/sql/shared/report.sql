-- Both parts of the report over {source}, which has a country and an account id per fact.
SELECT
    title,
    row_number() OVER (PARTITION BY title ORDER BY count(*) DESC, label NULLS FIRST) - 1 AS row_num,
    label,
    count(*) AS nevents
FROM (
    SELECT 'Events Per Country' AS title, country AS label FROM {source}
    UNION ALL
    SELECT 'Events by User Type', user_type FROM ({typed_users of {source}})
)
GROUP BY title, label
