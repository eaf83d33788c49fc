WITH clean AS ({clean_events})
SELECT
    user_type, count(*) AS nevents,
    row_number() OVER (ORDER BY count(*) DESC, user_type) - 1 AS row_num
FROM ({typed_users of clean})
GROUP BY user_type
