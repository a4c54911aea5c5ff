-- Block number and file type of every object name in the latest listing.
WITH cur AS (
  SELECT name FROM bucket_objects WHERE listed_at = (SELECT max(listed_at) FROM bucket_objects)
), s AS (
  SELECT name,
    CASE WHEN starts_with(name, 'raw/') THEN 'raw'
         WHEN starts_with(name, 'decoded/') THEN 'decoded' ELSE 'unknown' END AS file_type,
    CASE WHEN starts_with(name, 'raw/') THEN substr(name, 5)
         WHEN starts_with(name, 'decoded/') THEN substr(name, 9)
         ELSE regexp_extract(name, '([^/]*)$', 1) END AS tail
  FROM cur
)
SELECT name, file_type,
  TRY_CAST(COALESCE(
    NULLIF(regexp_extract(tail, 'block_(\d+)\.json', 1), ''),
    NULLIF(regexp_extract(tail, 'quicknode.*_(\d+)-\d+\.json', 1), ''),
    NULLIF(regexp_extract(tail, '(\d+)\.json$', 1), ''),
    NULLIF(regexp_extract(tail, '_(\d+)[^0-9]', 1), '')) AS BIGINT) AS block_number
FROM s
