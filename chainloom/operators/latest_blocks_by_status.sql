-- The 100 highest-numbered invalid ledger blocks, blank paths replaced by the raw path.
SELECT block_number,
  CASE WHEN gcs_path IS NULL OR trim(gcs_path) = '' THEN 'raw/' || block_number::VARCHAR || '.json'
       ELSE gcs_path END AS path
FROM block_ledger WHERE status = 'invalid' ORDER BY block_number DESC LIMIT 100
