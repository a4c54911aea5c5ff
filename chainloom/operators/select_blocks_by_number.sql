-- Numbers of every work list, looked up among raw catalog objects.
WITH lines AS (
  SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS v FROM worklists
), nums AS (
  SELECT DISTINCT TRY_CAST(v AS BIGINT) AS block_number FROM lines WHERE regexp_full_match(v, '[0-9]+')
), have AS (
  SELECT block_number, min(path) AS path FROM object_catalog
  WHERE file_type = 'raw' AND block_number IS NOT NULL GROUP BY block_number
)
SELECT n.block_number, h.path IS NOT NULL AS found, h.path
FROM nums n LEFT JOIN have h USING (block_number)
WHERE n.block_number IS NOT NULL
