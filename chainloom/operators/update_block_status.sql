-- Ledger after applying status requests (highest request id per block wins), with rejects.
WITH w AS (
  SELECT block_number, arg_max(request_id, request_id) AS request_id,
    arg_max(status, request_id) AS status, arg_max(error_message, request_id) AS error_message
  FROM status_requests GROUP BY block_number
)
SELECT l.block_number,
  CASE WHEN w.request_id IS NOT NULL THEN w.status ELSE l.status END AS status,
  CASE WHEN w.request_id IS NOT NULL THEN w.error_message ELSE l.errors END AS errors,
  false AS rejected, w.request_id
FROM block_ledger l LEFT JOIN w USING (block_number)
UNION ALL
SELECT r.block_number, r.status, r.error_message AS errors, true AS rejected, r.request_id
FROM status_requests r ANTI JOIN block_ledger l USING (block_number)
