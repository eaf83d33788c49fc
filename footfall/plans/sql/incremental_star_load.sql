WITH earlier AS (FROM raw_stage WHERE time::DATE < (SELECT max(time)::DATE FROM raw_stage)),
old_facts AS ({fact_values of earlier}),
new_facts AS ({fact_values of raw_stage})
SELECT n.*, if(o.event IS NULL, 'inserted', 'updated') AS outcome
FROM (FROM new_facts EXCEPT FROM old_facts) n
LEFT JOIN old_facts o USING (event, time, unique_visitor_id)
UNION ALL
SELECT *, 'deleted' FROM old_facts ANTI JOIN new_facts USING (event, time, unique_visitor_id)
