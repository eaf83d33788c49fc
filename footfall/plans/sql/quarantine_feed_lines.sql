WITH lines AS ({feed_lines})
SELECT line_id, reason, NULL::BIGINT AS kept_line_id, payload FROM lines WHERE reason IS NOT NULL
UNION ALL
SELECT
    line_id,
    if(
        [ha_user_id, browser, os, country_code]
            IS NOT DISTINCT FROM first([ha_user_id, browser, os, country_code]) OVER same_key,
        'repeated_row',
        'conflicting_key'
    ),
    first(line_id) OVER same_key,
    payload
FROM lines
WHERE reason IS NULL
WINDOW same_key AS (PARTITION BY event, time, unique_visitor_id ORDER BY line_id)
QUALIFY row_number() OVER same_key > 1
