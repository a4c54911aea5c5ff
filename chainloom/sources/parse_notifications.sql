-- Object path of every notification, or why its envelope is rejected.
WITH m AS (
  SELECT message_id, min(publish_time) AS publish_time, first(envelope) AS envelope
  FROM notifications GROUP BY message_id
), p AS (
  SELECT *, CASE WHEN json_valid(envelope) THEN envelope::JSON END AS doc FROM m
), q AS (
  SELECT *,
    json_extract_string(doc, '$.message.data') AS data_text,
    coalesce(json_type(doc) = 'OBJECT' AND doc::VARCHAR <> '{}' AND json_keys(doc) <> [], false) AS is_obj,
    coalesce(json_type(doc, '$.message') NOT IN ('NULL'), false) AS has_message,
    coalesce(json_type(doc, '$.message.data') NOT IN ('NULL'), false) AS has_data
  FROM p
), r AS (
  SELECT *, TRY(decode(from_base64(data_text))) AS inner_text FROM q
), s AS (
  SELECT *, CASE WHEN json_valid(inner_text) AND json_type(inner_text) = 'OBJECT' THEN inner_text::JSON END AS inner_doc FROM r
), t AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'empty_envelope'
         WHEN NOT has_message THEN 'no_message'
         WHEN NOT has_data THEN 'no_data'
         WHEN inner_doc IS NULL THEN 'bad_base64'
         WHEN coalesce(json_type(inner_doc, '$.name') <> 'VARCHAR', true) THEN 'no_name' END AS reject_reason
  FROM s
)
SELECT message_id, publish_time,
  CASE WHEN reject_reason IS NULL THEN json_extract_string(inner_doc, '$.name') END AS path,
  CASE WHEN reject_reason IS NULL THEN starts_with(json_extract_string(inner_doc, '$.name'), 'decoded/') END AS is_decoded,
  reject_reason
FROM t
