-- Content and version identifiers of latest-listing objects; zero, empty and null are missing.
WITH cur AS (
  SELECT *, CAST(floor(epoch(updated)) AS BIGINT) AS e
  FROM bucket_objects WHERE listed_at = (SELECT max(listed_at) FROM bucket_objects)
)
SELECT name,
  CASE WHEN md5_hash IS NOT NULL AND md5_hash <> '' THEN md5_hash
       WHEN generation IS NOT NULL AND generation <> 0 THEN concat_ws('_', generation::VARCHAR, e::VARCHAR)
       ELSE concat_ws('_', size::VARCHAR, name) END AS content_id,
  CASE WHEN generation IS NOT NULL AND generation <> 0 AND metageneration IS NOT NULL AND metageneration <> 0
         THEN generation::VARCHAR || '_' || metageneration::VARCHAR
       WHEN md5_hash IS NOT NULL AND md5_hash <> '' THEN md5_hash
       WHEN e IS NOT NULL AND e <> 0 AND size IS NOT NULL AND size <> 0 THEN e::VARCHAR || '_' || size::VARCHAR
       ELSE size::VARCHAR END AS version_id
FROM cur
