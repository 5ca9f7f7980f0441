-- Per-snapshot hypervisor events merged so that the earliest snapshot supplies the properties.
SELECT event_time, host, event, properties FROM (
WITH p AS (
SELECT n.snapshot_time, n.id AS node_id, s.id AS service_id, n.hypervisor_hostname AS host, n.vcpus, n.memory_mb, n.local_gb,
       n.created_at, n.updated_at AS node_updated_at, n.deleted_at, s.disabled, s.updated_at AS service_updated_at
FROM (
SELECT snapshot_time, 'node' AS kind, id, host, hypervisor_hostname, CAST(NULL AS VARCHAR) AS "binary", CAST(NULL AS BOOLEAN) AS disabled,
       vcpus, memory_mb, local_gb, created_at, updated_at, deleted_at
FROM (
SELECT CAST(days.d AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 1 HOUR AS snapshot_time, ch.id, ch.host, ch.hypervisor_hostname, ch.vcpus, ch.memory_mb, ch.local_gb, ch.created_at, ch.updated_at, ch.deleted_at
FROM (SELECT range AS d FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY)) days
JOIN (SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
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
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_nova_compute_nodes))) ch ON ch.id IS NOT NULL AND ch.audit_changed_at < days.d + INTERVAL 1 DAY
QUALIFY row_number() OVER (PARTITION BY days.d, ch.id ORDER BY ch.audit_changed_at DESC, ch.audit_id DESC) = 1
   AND ch.audit_event_type <> 'DELETE'
)
UNION ALL
SELECT snapshot_time, 'service' AS kind, id, host, NULL, "binary", disabled, NULL, NULL, NULL, NULL, updated_at, NULL
FROM (
SELECT CAST(days.d AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 1 HOUR AS snapshot_time, ch.id, ch.host, ch."binary", ch.disabled, ch.updated_at
FROM (SELECT range AS d FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY)) days
JOIN (SELECT audit_id, audit_event_type, CASE WHEN regexp_full_match(audit_changed_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(audit_changed_at, 1, 19), 'T', ' ') || regexp_extract(audit_changed_at, '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS audit_changed_at,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS "id",
       json_extract_string(j, '$.host') AS "host",
       json_extract_string(j, '$.binary') AS "binary",
       json_extract_string(j, '$.topic') AS "topic",
       coalesce(json_extract_string(j, '$.disabled') IN ('1', 'true'), false) AS "disabled",
       json_extract_string(j, '$.disabled_reason') AS "disabled_reason",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.updated_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.updated_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.updated_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "updated_at",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.deleted_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.deleted_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.deleted_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "deleted_at"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_nova_services))) ch ON ch.id IS NOT NULL AND ch.audit_changed_at < days.d + INTERVAL 1 DAY
QUALIFY row_number() OVER (PARTITION BY days.d, ch.id ORDER BY ch.audit_changed_at DESC, ch.audit_id DESC) = 1
   AND ch.audit_event_type <> 'DELETE'
)
) n JOIN (
SELECT snapshot_time, 'node' AS kind, id, host, hypervisor_hostname, CAST(NULL AS VARCHAR) AS "binary", CAST(NULL AS BOOLEAN) AS disabled,
       vcpus, memory_mb, local_gb, created_at, updated_at, deleted_at
FROM (
SELECT CAST(days.d AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 1 HOUR AS snapshot_time, ch.id, ch.host, ch.hypervisor_hostname, ch.vcpus, ch.memory_mb, ch.local_gb, ch.created_at, ch.updated_at, ch.deleted_at
FROM (SELECT range AS d FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY)) days
JOIN (SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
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
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_nova_compute_nodes))) ch ON ch.id IS NOT NULL AND ch.audit_changed_at < days.d + INTERVAL 1 DAY
QUALIFY row_number() OVER (PARTITION BY days.d, ch.id ORDER BY ch.audit_changed_at DESC, ch.audit_id DESC) = 1
   AND ch.audit_event_type <> 'DELETE'
)
UNION ALL
SELECT snapshot_time, 'service' AS kind, id, host, NULL, "binary", disabled, NULL, NULL, NULL, NULL, updated_at, NULL
FROM (
SELECT CAST(days.d AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 1 HOUR AS snapshot_time, ch.id, ch.host, ch."binary", ch.disabled, ch.updated_at
FROM (SELECT range AS d FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY)) days
JOIN (SELECT audit_id, audit_event_type, CASE WHEN regexp_full_match(audit_changed_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(audit_changed_at, 1, 19), 'T', ' ') || regexp_extract(audit_changed_at, '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS audit_changed_at,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS "id",
       json_extract_string(j, '$.host') AS "host",
       json_extract_string(j, '$.binary') AS "binary",
       json_extract_string(j, '$.topic') AS "topic",
       coalesce(json_extract_string(j, '$.disabled') IN ('1', 'true'), false) AS "disabled",
       json_extract_string(j, '$.disabled_reason') AS "disabled_reason",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.updated_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.updated_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.updated_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "updated_at",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.deleted_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.deleted_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.deleted_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "deleted_at"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_nova_services))) ch ON ch.id IS NOT NULL AND ch.audit_changed_at < days.d + INTERVAL 1 DAY
QUALIFY row_number() OVER (PARTITION BY days.d, ch.id ORDER BY ch.audit_changed_at DESC, ch.audit_id DESC) = 1
   AND ch.audit_event_type <> 'DELETE'
)
) s
  ON n.kind = 'node' AND s.kind = 'service' AND s."binary" = 'nova-compute' AND n.snapshot_time = s.snapshot_time AND n.host = s.host
),
e AS (
  SELECT snapshot_time, host, node_id, service_id, 'CREATE' AS event, created_at AS event_time, MAP(['rack', 'vcpu_capability', 'memory_capability_mb', 'disk_capability_gb'], [CASE WHEN regexp_matches(host, '([A-Za-z0-9_][0-9]{2})-([0-9]{2})') THEN regexp_extract(host, '([A-Za-z0-9_][0-9]{2})-([0-9]{2})', 1) ELSE 'UNKNOWN' END, CAST(vcpus AS VARCHAR), CAST(memory_mb AS VARCHAR), CAST(local_gb AS VARCHAR)]) AS properties FROM p
  UNION ALL SELECT snapshot_time, host, node_id, service_id, 'UPDATE', node_updated_at, MAP(['rack', 'vcpu_capability', 'memory_capability_mb', 'disk_capability_gb'], [CASE WHEN regexp_matches(host, '([A-Za-z0-9_][0-9]{2})-([0-9]{2})') THEN regexp_extract(host, '([A-Za-z0-9_][0-9]{2})-([0-9]{2})', 1) ELSE 'UNKNOWN' END, CAST(vcpus AS VARCHAR), CAST(memory_mb AS VARCHAR), CAST(local_gb AS VARCHAR)]) FROM p
  UNION ALL SELECT snapshot_time, host, node_id, service_id, 'DELETE', deleted_at, MAP() FROM p
  UNION ALL SELECT snapshot_time, host, node_id, service_id, CASE WHEN coalesce(disabled, false) THEN 'DISABLE' ELSE 'ENABLE' END, service_updated_at, MAP(['rack', 'vcpu_capability', 'memory_capability_mb', 'disk_capability_gb'], [CASE WHEN regexp_matches(host, '([A-Za-z0-9_][0-9]{2})-([0-9]{2})') THEN regexp_extract(host, '([A-Za-z0-9_][0-9]{2})-([0-9]{2})', 1) ELSE 'UNKNOWN' END, CAST(vcpus AS VARCHAR), CAST(memory_mb AS VARCHAR), CAST(local_gb AS VARCHAR)]) FROM p)
SELECT event_time, host, event, properties, snapshot_time FROM e
WHERE event_time IS NOT NULL AND host IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_time, host, event_time, event ORDER BY node_id DESC, service_id DESC) = 1
)
QUALIFY row_number() OVER (PARTITION BY event_time, host, event ORDER BY snapshot_time) = 1
