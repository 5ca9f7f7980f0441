-- Per-snapshot bare-metal CREATE, UPDATE and status events with the full property map.
WITH j AS (
WITH n AS (
SELECT CAST(days.d AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 1 HOUR AS snapshot_time, ch.id, ch.uuid, ch.maintenance, ch.updated_at
FROM (SELECT range AS d FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY)) days
JOIN (SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS "id",
       json_extract_string(j, '$.uuid') AS "uuid",
       json_extract_string(j, '$.name') AS "name",
       json_extract_string(j, '$.provision_state') AS "provision_state",
       json_extract_string(j, '$.power_state') AS "power_state",
       coalesce(json_extract_string(j, '$.maintenance') IN ('1', 'true'), false) AS "maintenance",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.updated_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.updated_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.updated_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "updated_at"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_ironic_nodes))) ch ON ch.id IS NOT NULL AND ch.audit_changed_at < days.d + INTERVAL 1 DAY
QUALIFY row_number() OVER (PARTITION BY days.d, ch.id ORDER BY ch.audit_changed_at DESC, ch.audit_id DESC) = 1
   AND ch.audit_event_type <> 'DELETE'
),
h AS (
SELECT CAST(days.d AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 1 HOUR AS snapshot_time, ch.id, ch.hypervisor_hostname, ch.created_at
FROM (SELECT range AS d FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY)) days
JOIN (SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
       json_extract_string(j, '$.id') AS "id",
       json_extract_string(j, '$.hypervisor_hostname') AS "hypervisor_hostname",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.created_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.created_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.created_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "created_at"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_blazar_computehosts))) ch ON ch.id IS NOT NULL AND ch.audit_changed_at < days.d + INTERVAL 1 DAY
QUALIFY row_number() OVER (PARTITION BY days.d, ch.id ORDER BY ch.audit_changed_at DESC, ch.audit_id DESC) = 1
   AND ch.audit_event_type <> 'DELETE'
),
c AS (
SELECT CAST(days.d AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 1 HOUR AS snapshot_time, ch.id, ch.computehost_id, ch.property_id, ch.capability_value, ch.created_at, ch.updated_at
FROM (SELECT range AS d FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY)) days
JOIN (SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
       json_extract_string(j, '$.id') AS "id",
       json_extract_string(j, '$.computehost_id') AS "computehost_id",
       json_extract_string(j, '$.property_id') AS "property_id",
       json_extract_string(j, '$.capability_value') AS "capability_value",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.created_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.created_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.created_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "created_at",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.updated_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.updated_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.updated_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "updated_at"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_blazar_extra_capabilities))) ch ON ch.id IS NOT NULL AND ch.audit_changed_at < days.d + INTERVAL 1 DAY
QUALIFY row_number() OVER (PARTITION BY days.d, ch.id ORDER BY ch.audit_changed_at DESC, ch.audit_id DESC) = 1
   AND ch.audit_event_type <> 'DELETE'
),
p AS (
SELECT CAST(days.d AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 1 HOUR AS snapshot_time, ch.id, ch.property_name
FROM (SELECT range AS d FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY)) days
JOIN (SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
       json_extract_string(j, '$.id') AS "id",
       json_extract_string(j, '$.property_name') AS "property_name"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_blazar_resource_properties))) ch ON ch.id IS NOT NULL AND ch.audit_changed_at < days.d + INTERVAL 1 DAY
QUALIFY row_number() OVER (PARTITION BY days.d, ch.id ORDER BY ch.audit_changed_at DESC, ch.audit_id DESC) = 1
   AND ch.audit_event_type <> 'DELETE'
)
SELECT n.snapshot_time, n.uuid AS node_id, h.id AS computehost_id, c.id AS capability_row_id, h.created_at AS create_date,
       c.created_at AS cap_created_at, c.updated_at AS cap_updated_at, n.updated_at AS node_updated_at,
       coalesce(n.maintenance, false) AS maintenance, p.property_name AS capability_name, c.capability_value
FROM n JOIN h ON n.snapshot_time = h.snapshot_time AND n.uuid = h.hypervisor_hostname
JOIN c ON c.snapshot_time = h.snapshot_time AND c.computehost_id = h.id
LEFT JOIN p ON p.snapshot_time = c.snapshot_time AND p.id = c.property_id
WHERE p.property_name IN ('node_type', 'placement.rack', 'architecture.platform_type', 'main_memory.ram_size', 'architecture.smt_size', 'architecture.smp_size', 'storage_devices.0.size')
),
per_name AS (
  SELECT snapshot_time, node_id, capability_name, capability_value AS value FROM j
  QUALIFY row_number() OVER (PARTITION BY snapshot_time, node_id, capability_name ORDER BY computehost_id DESC, capability_row_id DESC) = 1),
maps AS (
  SELECT snapshot_time, node_id, map_from_entries(list(struct_pack(k := capability_name, v := value) ORDER BY capability_name)) AS properties
  FROM per_name GROUP BY snapshot_time, node_id),
times AS (
  SELECT snapshot_time, node_id,
         first(create_date ORDER BY computehost_id DESC, capability_row_id DESC) AS create_time,
         max(greatest(cap_created_at, cap_updated_at)) AS update_time
  FROM j GROUP BY snapshot_time, node_id),
status AS (SELECT DISTINCT snapshot_time, node_id, node_updated_at, maintenance FROM j)
SELECT t.create_time AS event_time, t.node_id AS host, 'CREATE' AS event, m.properties, t.snapshot_time
FROM times t JOIN maps m USING (snapshot_time, node_id) WHERE t.create_time IS NOT NULL AND t.node_id IS NOT NULL
UNION ALL
SELECT t.update_time, t.node_id, 'UPDATE', m.properties, t.snapshot_time
FROM times t JOIN maps m USING (snapshot_time, node_id) WHERE t.update_time IS NOT NULL AND t.node_id IS NOT NULL
UNION ALL
SELECT s.node_updated_at, s.node_id, CASE WHEN s.maintenance THEN 'DISABLE' ELSE 'ENABLE' END, m.properties, s.snapshot_time
FROM status s JOIN maps m USING (snapshot_time, node_id) WHERE s.node_updated_at IS NOT NULL AND s.node_id IS NOT NULL
