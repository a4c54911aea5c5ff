-- Payload block numbers landed in more than one row.
WITH r AS (
  SELECT path, line_no, TRY_CAST('0x' || substr(json_extract_string(body, '$.block'), 3) AS BIGINT) AS block_number
  FROM block_files
  WHERE json_valid(body) AND json_type(body, '$.block') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(body, '$.block'), '0[xX][0-9a-fA-F]+')
)
SELECT block_number, count(*) AS rows, count(DISTINCT (path, line_no)) AS documents,
  list_sort(list_distinct(list(path))) AS paths
FROM r WHERE block_number IS NOT NULL GROUP BY block_number HAVING count(*) > 1
