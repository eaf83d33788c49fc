-- The rows of {source} with the type of their device.
SELECT
    *,
    CASE
        WHEN lower(browser) LIKE '%mobile%' AND lower(os) LIKE '%windows%' THEN 'unknown'
        WHEN lower(browser) LIKE '%mobile%' THEN 'mobile'
        WHEN regexp_full_match(lower(os), '[\t-\r\x{85}\pZ]*android[\t-\r\x{85}\pZ]*') THEN 'mobile'
        WHEN regexp_matches(browser, '[^\t-\r\x{85}\pZ]')
            AND regexp_matches(os, '[^\t-\r\x{85}\pZ]')
            THEN 'desktop'
        ELSE 'unknown'
    END AS device_type
FROM {source}
