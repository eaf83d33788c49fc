WITH staged AS ({backfill_raw_stage}), facts AS ({fact_values of staged})
FROM ({report of facts})
