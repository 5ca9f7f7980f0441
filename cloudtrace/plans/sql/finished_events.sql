-- Joined event records that have a finish time.
SELECT * FROM (
WITH reg AS (
SELECT uuid, audit_id, user_id, project_id, hostname, host, node, vcpus, memory_mb, root_gb
FROM (SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
       json_extract_string(j, '$.uuid') AS "uuid",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS "id",
       json_extract_string(j, '$.user_id') AS "user_id",
       json_extract_string(j, '$.project_id') AS "project_id",
       json_extract_string(j, '$.display_name') AS "display_name",
       json_extract_string(j, '$.hostname') AS "hostname",
       json_extract_string(j, '$.host') AS "host",
       json_extract_string(j, '$.node') AS "node",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.vcpus'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.vcpus') AS BIGINT) END AS "vcpus",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.memory_mb'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.memory_mb') AS BIGINT) END AS "memory_mb",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.root_gb'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.root_gb') AS BIGINT) END AS "root_gb",
       json_extract_string(j, '$.vm_state') AS "vm_state",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.created_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.created_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.created_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "created_at",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.deleted_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.deleted_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.deleted_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "deleted_at"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_nova_instances))) s
WHERE audit_event_type = 'INSERT' AND uuid IS NOT NULL
  AND user_id IS DISTINCT FROM 'admin' AND project_id IS DISTINCT FROM 'admin'
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY audit_id) = 1
),
     act AS (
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
),
     ev AS (SELECT * FROM (SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS "id",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.action_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.action_id') AS BIGINT) END AS "action_id",
       json_extract_string(j, '$.event') AS "event",
       json_extract_string(j, '$.result') AS "result",
       json_extract_string(j, '$.host') AS "host",
       json_extract_string(j, '$.traceback') AS "traceback",
       json_extract_string(j, '$.details') AS "details",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.start_time'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.start_time'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.start_time'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "start_time",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.finish_time'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.finish_time'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.finish_time'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "finish_time"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_nova_instance_actions_events))) s WHERE audit_event_type = 'INSERT')
SELECT ev.audit_id AS event_audit_id, reg.uuid, ev.action_id, ev.event, ev.start_time, ev.finish_time, ev.result,
       ev.host AS event_host, reg.host AS instance_host, reg.node, reg.hostname, reg.user_id, reg.project_id,
       reg.vcpus, reg.memory_mb, reg.root_gb
FROM reg JOIN act ON reg.uuid = act.instance_uuid JOIN ev ON act.id = ev.action_id
) WHERE finish_time IS NOT NULL
