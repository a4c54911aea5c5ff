-- Every object of the latest listing with its metadata.
SELECT name, size, updated, time_created, md5_hash, generation, metageneration
FROM bucket_objects WHERE listed_at = (SELECT max(listed_at) FROM bucket_objects)
