SELECT step::INTEGER AS step, 'raw' AS stage,
    if(step < 1, (SELECT count(*) FROM raw_stage), 0) AS n_rows
FROM range(4) steps(step)
UNION ALL
SELECT step::INTEGER, 'preprocess', if(step < 3, (SELECT count(*) FROM ({clean_events})), 0)
FROM range(4) steps(step)
