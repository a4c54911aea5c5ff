-- Feed, raw and decoded object names of every ledger block number.
SELECT DISTINCT block_number,
  'raw/quicknode_' || lpad(block_number::VARCHAR, CAST(greatest(12, length(block_number::VARCHAR)) AS INTEGER), '0') || '-' ||
    lpad(block_number::VARCHAR, CAST(greatest(12, length(block_number::VARCHAR)) AS INTEGER), '0') || '.json' AS feed_path,
  'raw/' || block_number::VARCHAR || '.json' AS raw_path,
  'decoded/' || block_number::VARCHAR || '.json' AS decoded_path
FROM block_ledger WHERE block_number IS NOT NULL
