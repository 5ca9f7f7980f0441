-- Typed rows of audit_nova_compute_nodes, one per distinct audit_id.
SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS "id",
       json_extract_string(j, '$.uuid') AS "uuid",
       json_extract_string(j, '$.host') AS "host",
       json_extract_string(j, '$.hypervisor_hostname') AS "hypervisor_hostname",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.vcpus'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.vcpus') AS BIGINT) END AS "vcpus",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.memory_mb'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.memory_mb') AS BIGINT) END AS "memory_mb",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.local_gb'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.local_gb') AS BIGINT) END AS "local_gb",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.created_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.created_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.created_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "created_at",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.updated_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.updated_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.updated_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "updated_at",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.deleted_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.deleted_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.deleted_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "deleted_at"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_nova_compute_nodes))
