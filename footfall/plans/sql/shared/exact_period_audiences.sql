-- Events and visitors per calendar period, which the merged daily summaries approach.
SELECT
    grain, date_trunc(grain, date)::DATE AS period_start,
    count(*) AS nevents, count(DISTINCT unique_visitor_id) AS n_visitors
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM ({timed_facts}))
GROUP BY ALL
