-- Ledger block counts per status, total and highest block number.
SELECT count_if(status = 'pending') AS pending, count_if(status = 'processing') AS processing,
  count_if(status = 'valid') AS valid, count_if(status = 'invalid') AS invalid,
  count(*) AS total, max(block_number) AS latest_block
FROM block_ledger
