-- Names new, deleted or changed between the two latest listings.
WITH t AS (SELECT DISTINCT listed_at FROM bucket_objects),
cur AS (SELECT * FROM bucket_objects WHERE listed_at = (SELECT max(listed_at) FROM t)),
prev AS (SELECT * FROM bucket_objects
         WHERE listed_at = (SELECT listed_at FROM t ORDER BY listed_at DESC LIMIT 1 OFFSET 1))
SELECT coalesce(c.name, p.name) AS name,
  CASE WHEN p.name IS NULL THEN 'new' WHEN c.name IS NULL THEN 'deleted' ELSE 'changed' END AS change
FROM cur c FULL OUTER JOIN prev p ON c.name = p.name
WHERE p.name IS NULL OR c.name IS NULL
   OR c.generation IS DISTINCT FROM p.generation
   OR c.metageneration IS DISTINCT FROM p.metageneration
   OR c.md5_hash IS DISTINCT FROM p.md5_hash
