-- Stored documents of every raw object in the latest listing, missing and empty ones flagged.
WITH want AS (
  SELECT DISTINCT name AS path FROM bucket_objects
  WHERE listed_at = (SELECT max(listed_at) FROM bucket_objects) AND starts_with(name, 'raw/')
), docs AS (SELECT DISTINCT path, line_no, body FROM block_files)
SELECT w.path, d.line_no, d.body, d.line_no IS NOT NULL AS found,
  coalesce(d.line_no IS NOT NULL AND length(d.body) = 0, false) AS empty,
  CASE WHEN d.line_no IS NULL OR length(d.body) = 0 THEN 'download' END AS error
FROM want w LEFT JOIN docs d USING (path)
