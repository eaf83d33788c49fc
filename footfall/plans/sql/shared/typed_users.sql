-- The rows of {source} with the type of their user.
SELECT
    *,
    if(left(ltrim(ha_user_id, '0'), 1) BETWEEN '1' AND '9', 'Authenticated', 'Unauthenticated')
        AS user_type
FROM {source}
