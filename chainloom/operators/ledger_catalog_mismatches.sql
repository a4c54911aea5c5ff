-- Ledger rows that disagree with the latest listing of stored objects.
WITH cur AS (
  SELECT name FROM bucket_objects WHERE listed_at = (SELECT max(listed_at) FROM bucket_objects)
), raws AS (
  SELECT name, TRY_CAST(COALESCE(
      NULLIF(regexp_extract(substr(name, 5), 'block_(\d+)\.json', 1), ''),
      NULLIF(regexp_extract(substr(name, 5), 'quicknode.*_(\d+)-\d+\.json', 1), ''),
      NULLIF(regexp_extract(substr(name, 5), '(\d+)\.json$', 1), ''),
      NULLIF(regexp_extract(substr(name, 5), '_(\d+)[^0-9]', 1), '')) AS BIGINT) AS block_number
  FROM cur WHERE starts_with(name, 'raw/')
)
SELECT block_number, 'valid_without_decoded' AS kind, gcs_path AS path FROM block_ledger
WHERE status = 'valid' AND 'decoded/' || block_number::VARCHAR || '.json' NOT IN (SELECT name FROM cur)
UNION ALL
SELECT block_number, 'stuck_processing', gcs_path FROM block_ledger WHERE status = 'processing'
UNION ALL
SELECT block_number, 'missing_raw', gcs_path FROM block_ledger
WHERE trim(gcs_path) <> '' AND gcs_path NOT IN (SELECT name FROM cur)
UNION ALL
SELECT block_number, 'unrecorded_raw', min(name) FROM raws
WHERE block_number IS NOT NULL AND block_number NOT IN (SELECT block_number FROM block_ledger)
GROUP BY block_number
