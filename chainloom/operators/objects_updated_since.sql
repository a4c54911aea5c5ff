-- Latest-listing objects updated or created after the previous listing was taken.
WITH t AS (SELECT DISTINCT listed_at FROM bucket_objects),
since AS (SELECT coalesce((SELECT listed_at FROM t ORDER BY listed_at DESC LIMIT 1 OFFSET 1),
                          (SELECT max(listed_at) FROM t)) AS ts)
SELECT name, updated, time_created
FROM bucket_objects, since
WHERE listed_at = (SELECT max(listed_at) FROM bucket_objects)
  AND (coalesce(updated > since.ts, false) OR coalesce(time_created > since.ts, false))
