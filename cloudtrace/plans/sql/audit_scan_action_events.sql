-- Typed rows of audit_nova_instance_actions_events, one per distinct audit_id.
SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS "id",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.action_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.action_id') AS BIGINT) END AS "action_id",
       json_extract_string(j, '$.event') AS "event",
       json_extract_string(j, '$.result') AS "result",
       json_extract_string(j, '$.host') AS "host",
       json_extract_string(j, '$.traceback') AS "traceback",
       json_extract_string(j, '$.details') AS "details",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.start_time'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.start_time'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.start_time'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "start_time",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.finish_time'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.finish_time'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.finish_time'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "finish_time"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_nova_instance_actions_events))
