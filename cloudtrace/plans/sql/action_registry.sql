-- First INSERT image per instance action id.
SELECT id, audit_id, instance_uuid, created_at
FROM (SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS "id",
       json_extract_string(j, '$.instance_uuid') AS "instance_uuid",
       json_extract_string(j, '$.action') AS "action",
       json_extract_string(j, '$.request_id') AS "request_id",
       json_extract_string(j, '$.user_id') AS "user_id",
       json_extract_string(j, '$.project_id') AS "project_id",
       json_extract_string(j, '$.message') AS "message",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.created_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.created_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.created_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "created_at",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.start_time'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.start_time'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.start_time'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "start_time",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.finish_time'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.finish_time'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.finish_time'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "finish_time"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_nova_instance_actions))) s
WHERE audit_event_type = 'INSERT' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY audit_id) = 1
