WITH documents AS (
    SELECT line_id, received_at, if(json_valid(payload), payload, 'null')::JSON AS doc
    FROM event_feed
),
objects AS (
    SELECT line_id, received_at, 'top' AS level, doc FROM documents
    UNION ALL
    SELECT line_id, received_at, 'properties', doc -> '$.properties' FROM documents
)
SELECT
    level,
    member.key AS field_name,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    if(
        level = 'top',
        member.key IN ('event', 'properties'),
        member.key IN ('time', 'unique_visitor_id', 'ha_user_id', 'browser', 'os', 'country_code')
    ) AS is_declared,
    count(DISTINCT line_id) AS n_lines,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM objects, json_each(doc) member
WHERE json_type(doc) = 'OBJECT'
GROUP BY ALL
