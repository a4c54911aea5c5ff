-- Kept lines of every work list: numbers when all of a list's lines are digits, else paths.
WITH l AS (
  SELECT list_name, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS value FROM worklists
), k AS (SELECT * FROM l WHERE value <> ''),
f AS (SELECT list_name, bool_and(regexp_full_match(value, '[0-9]+')) AS all_digits FROM k GROUP BY list_name)
SELECT list_name, line_no, CASE WHEN all_digits THEN 'number' ELSE 'path' END AS kind, value,
  CASE WHEN all_digits THEN TRY_CAST(value AS BIGINT) END AS block_number
FROM k JOIN f USING (list_name)
