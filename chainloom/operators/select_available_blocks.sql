-- Raw catalog paths with their block numbers.
SELECT path, block_number FROM object_catalog WHERE file_type = 'raw'
