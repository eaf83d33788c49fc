-- The rows of {source} with the seven event columns of their JSON column named envelope.
SELECT
    * EXCLUDE (envelope),
    envelope ->> '$.event' AS event,
    envelope ->> '$.properties.time' AS time_text,
    if(
        regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            AND time_text NOT LIKE '0000%',
        try_cast(time_text AS TIMESTAMP),
        NULL
    ) AS time,
    envelope ->> '$.properties.unique_visitor_id' AS unique_visitor_id,
    envelope ->> '$.properties.ha_user_id' AS ha_user_id,
    envelope ->> '$.properties.browser' AS browser,
    envelope ->> '$.properties.os' AS os,
    envelope ->> '$.properties.country_code' AS country_code
FROM {source}
