-- Typed rows of audit_nova_services, one per distinct audit_id.
SELECT audit_id, audit_event_type, CASE WHEN regexp_full_match(audit_changed_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(audit_changed_at, 1, 19), 'T', ' ') || regexp_extract(audit_changed_at, '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS audit_changed_at,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS "id",
       json_extract_string(j, '$.host') AS "host",
       json_extract_string(j, '$.binary') AS "binary",
       json_extract_string(j, '$.topic') AS "topic",
       coalesce(json_extract_string(j, '$.disabled') IN ('1', 'true'), false) AS "disabled",
       json_extract_string(j, '$.disabled_reason') AS "disabled_reason",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.updated_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.updated_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.updated_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "updated_at",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.deleted_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.deleted_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.deleted_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "deleted_at"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_nova_services))
