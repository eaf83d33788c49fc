WITH fresh AS ({backfill_raw_stage})
FROM fresh
UNION ALL BY NAME
FROM raw_stage WHERE batch_id NOT IN (SELECT batch_id FROM fresh)
