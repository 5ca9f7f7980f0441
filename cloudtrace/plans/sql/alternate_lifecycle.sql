-- Trimmed hypervisor events with CREATE and DELETE alternating.
SELECT event_time, host, event, properties FROM (
  SELECT *, last_value(CASE WHEN event IN ('CREATE', 'DELETE') THEN event END IGNORE NULLS)
              OVER (PARTITION BY host ORDER BY event_time, event ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM (
SELECT event_time, host, event, properties FROM (
WITH a AS (WITH v AS (
  SELECT audit_id, audit_event_type, coalesce(nullif(hypervisor_hostname, ''), nullif(host, '')) AS host,
         audit_changed_at AS audit_time, coalesce(created_at, audit_changed_at) AS created,
         coalesce(deleted_at, CASE WHEN audit_event_type = 'DELETE' THEN audit_changed_at END) AS deleted,
         vcpus, memory_mb, local_gb
  FROM (SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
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
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_nova_compute_nodes))) s
  WHERE coalesce(nullif(hypervisor_hostname, ''), nullif(host, '')) IS NOT NULL),
svc AS (SELECT host, audit_changed_at AS service_time, disabled, audit_id AS service_audit_id
        FROM (SELECT audit_id, audit_event_type, CASE WHEN regexp_full_match(audit_changed_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(audit_changed_at, 1, 19), 'T', ' ') || regexp_extract(audit_changed_at, '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS audit_changed_at,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS "id",
       json_extract_string(j, '$.host') AS "host",
       json_extract_string(j, '$.binary') AS "binary",
       json_extract_string(j, '$.topic') AS "topic",
       coalesce(json_extract_string(j, '$.disabled') IN ('1', 'true'), false) AS "disabled",
       json_extract_string(j, '$.disabled_reason') AS "disabled_reason",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.updated_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.updated_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.updated_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "updated_at",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.deleted_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.deleted_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.deleted_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "deleted_at"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_nova_services))) s WHERE "binary" = 'nova-compute' AND audit_changed_at IS NOT NULL),
matched AS (
  SELECT v.audit_id, svc.service_time, svc.disabled, svc.service_audit_id
  FROM v JOIN svc ON v.host = svc.host AND svc.service_time <= v.audit_time
  QUALIFY row_number() OVER (PARTITION BY v.audit_id ORDER BY svc.service_time DESC, svc.service_audit_id DESC) = 1)
SELECT v.*, m.service_time, coalesce(m.disabled, false) AS disabled, m.service_audit_id
FROM v LEFT JOIN matched m USING (audit_id)
),
e AS (
  SELECT host, audit_time, audit_id, 'CREATE' AS event, created AS event_time, MAP(['rack', 'vcpu_capability', 'memory_capability_mb', 'disk_capability_gb'], [CASE WHEN regexp_matches(host, '([A-Za-z0-9_][0-9]{2})-([0-9]{2})') THEN regexp_extract(host, '([A-Za-z0-9_][0-9]{2})-([0-9]{2})', 1) ELSE 'UNKNOWN' END, CAST(vcpus AS VARCHAR), CAST(memory_mb AS VARCHAR), CAST(local_gb AS VARCHAR)]) AS properties FROM a
  UNION ALL SELECT host, audit_time, audit_id, 'UPDATE', audit_time, MAP(['rack', 'vcpu_capability', 'memory_capability_mb', 'disk_capability_gb'], [CASE WHEN regexp_matches(host, '([A-Za-z0-9_][0-9]{2})-([0-9]{2})') THEN regexp_extract(host, '([A-Za-z0-9_][0-9]{2})-([0-9]{2})', 1) ELSE 'UNKNOWN' END, CAST(vcpus AS VARCHAR), CAST(memory_mb AS VARCHAR), CAST(local_gb AS VARCHAR)]) FROM a
  UNION ALL SELECT host, audit_time, audit_id, 'DELETE', deleted, MAP() FROM a
  UNION ALL SELECT host, audit_time, audit_id, CASE WHEN disabled THEN 'DISABLE' ELSE 'ENABLE' END, service_time, MAP(['rack', 'vcpu_capability', 'memory_capability_mb', 'disk_capability_gb'], [CASE WHEN regexp_matches(host, '([A-Za-z0-9_][0-9]{2})-([0-9]{2})') THEN regexp_extract(host, '([A-Za-z0-9_][0-9]{2})-([0-9]{2})', 1) ELSE 'UNKNOWN' END, CAST(vcpus AS VARCHAR), CAST(memory_mb AS VARCHAR), CAST(local_gb AS VARCHAR)]) FROM a)
SELECT event_time, host, event, properties FROM e WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_time, host, event ORDER BY audit_time DESC, audit_id DESC) = 1
)
QUALIFY event_time >= min(CASE WHEN event = 'CREATE' THEN event_time END) OVER (PARTITION BY host)
))
WHERE NOT (event IN ('CREATE', 'DELETE') AND coalesce(prev, 'DELETE') = event)
