-- Each event name with its number of distinct events and all its visitors.
SELECT
    event, count(DISTINCT (time, unique_visitor_id)) AS nevents,
    list(DISTINCT unique_visitor_id) AS visitors
FROM raw_stage
GROUP BY event
