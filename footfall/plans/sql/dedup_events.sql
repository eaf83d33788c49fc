SELECT
    * EXCLUDE (batch_id),
    count(*) AS n_copies, count(DISTINCT batch_id) AS n_batches, min(batch_id) AS first_batch_id
FROM raw_stage
GROUP BY ALL
