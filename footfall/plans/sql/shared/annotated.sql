-- The rows of {source} with the digits of their account id and whether each device half is there.
SELECT
    *,
    nullif(regexp_extract(ha_user_id, '\p{Nd}+'), '') AS user_id,
    coalesce(regexp_matches(browser, '[^\t-\r\x{85}\pZ]'), false) AS has_browser,
    coalesce(regexp_matches(os, '[^\t-\r\x{85}\pZ]'), false) AS has_os
FROM {source}
