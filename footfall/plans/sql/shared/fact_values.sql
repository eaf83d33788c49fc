-- One of the cleaned rows of {source} per fact, as it reads back through the dimensions.
SELECT
    event, time, unique_visitor_id,
    nullif(ha_user_id, '') AS ha_user_id,
    if(c.browser = '' OR c.os = '', NULL, c.browser) AS browser,
    if(c.browser = '' OR c.os = '', NULL, c.os) AS os,
    country
FROM ({cleaned of {source}}) c
QUALIFY row_number() OVER (
    PARTITION BY event, time, unique_visitor_id ORDER BY c.browser DESC, c.os DESC, country DESC
) = 1
