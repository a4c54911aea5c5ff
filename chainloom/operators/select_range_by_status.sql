-- Valid ledger blocks with a path, from the lowest ledger block to the median one.
WITH b AS (SELECT min(block_number) AS lo, quantile_disc(block_number, 0.5) AS mid FROM block_ledger)
SELECT block_number, gcs_path AS path FROM block_ledger, b
WHERE status = 'valid' AND block_number BETWEEN b.lo AND b.mid AND trim(gcs_path) <> ''
ORDER BY block_number
