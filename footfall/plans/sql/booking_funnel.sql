WITH clean AS ({clean_events}),
acts AS (
    SELECT user_type || if(user_type = 'Authenticated', ha_user_id, unique_visitor_id) AS person,
        event, time
    FROM ({typed_users of clean})
),
s1 AS (SELECT person, min(time) AS reached FROM acts WHERE event = 'search' GROUP BY person),
s2 AS (
    SELECT person, min(time) AS reached FROM acts JOIN s1 USING (person)
    WHERE event = 'listing_view' AND time > s1.reached GROUP BY person
),
s3 AS (
    SELECT person, min(time) AS reached FROM acts JOIN s2 USING (person)
    WHERE event = 'start_booking' AND time > s2.reached GROUP BY person
),
s4 AS (
    SELECT person, min(time) AS reached FROM acts JOIN s3 USING (person)
    WHERE event = 'confirm_booking' AND time > s3.reached GROUP BY person
)
SELECT *, n_persons / nullif(lag(n_persons) OVER (ORDER BY step), 0) AS conversion
FROM (
    SELECT 1 AS step, 'search' AS event, count(*) AS n_persons FROM s1
    UNION ALL SELECT 2, 'listing_view', count(*) FROM s2
    UNION ALL SELECT 3, 'start_booking', count(*) FROM s3
    UNION ALL SELECT 4, 'confirm_booking', count(*) FROM s4
)
