-- The object catalog after upserting every object of the latest listing.
WITH cur AS (
  SELECT * FROM bucket_objects WHERE listed_at = (SELECT max(listed_at) FROM bucket_objects)
), new AS (
  SELECT name AS path,
    TRY_CAST(COALESCE(
      NULLIF(regexp_extract(tail, 'block_(\d+)\.json', 1), ''),
      NULLIF(regexp_extract(tail, 'quicknode.*_(\d+)-\d+\.json', 1), ''),
      NULLIF(regexp_extract(tail, '(\d+)\.json$', 1), ''),
      NULLIF(regexp_extract(tail, '_(\d+)[^0-9]', 1), '')) AS BIGINT) AS block_number,
    CASE WHEN starts_with(name, 'raw/') THEN 'raw'
         WHEN starts_with(name, 'decoded/') THEN 'decoded' ELSE 'unknown' END AS file_type,
    size, updated AS updated_at
  FROM (SELECT *, CASE WHEN starts_with(name, 'raw/') THEN substr(name, 5)
                       WHEN starts_with(name, 'decoded/') THEN substr(name, 9)
                       ELSE regexp_extract(name, '([^/]*)$', 1) END AS tail FROM cur)
)
SELECT *, (SELECT count(*) FROM new) AS listed_count FROM (
  SELECT path, block_number, file_type, size, updated_at FROM object_catalog
  WHERE path NOT IN (SELECT path FROM new)
  UNION ALL
  SELECT * FROM new
)
