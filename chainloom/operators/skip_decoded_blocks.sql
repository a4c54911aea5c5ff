-- Ledger blocks split into skipped (already decoded) and to process.
WITH dec AS (
  SELECT block_number FROM object_catalog WHERE file_type = 'decoded' AND block_number IS NOT NULL
  UNION
  SELECT TRY_CAST(regexp_extract(name, '^decoded/(\d+)\.json$', 1) AS BIGINT)
  FROM bucket_objects
  WHERE listed_at = (SELECT max(listed_at) FROM bucket_objects) AND regexp_matches(name, '^decoded/(\d+)\.json$')
), req AS (SELECT DISTINCT block_number FROM block_ledger)
SELECT r.block_number, d.block_number IS NOT NULL AS skip,
  CASE WHEN d.block_number IS NOT NULL THEN 'already_decoded' END AS reason
FROM req r LEFT JOIN (SELECT DISTINCT block_number FROM dec WHERE block_number IS NOT NULL) d USING (block_number)
