-- Raw bare-metal create, update and maintenance status events per node.
WITH t AS (
SELECT node_uuid, first(host_created_at ORDER BY node_audit_id, host_audit_id, cap_audit_id, prop_audit_id) AS create_time,
       coalesce(max(cap_time), first(host_created_at ORDER BY node_audit_id, host_audit_id, cap_audit_id, prop_audit_id)) AS update_time
FROM (
SELECT n.uuid AS node_uuid, n.audit_id AS node_audit_id, h.audit_id AS host_audit_id, c.audit_id AS cap_audit_id, p.audit_id AS prop_audit_id,
       n.audit_changed_at AS node_time, n.maintenance, h.created_at AS host_created_at, c.audit_changed_at AS cap_time,
       p.property_name, c.capability_value
FROM (SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS "id",
       json_extract_string(j, '$.uuid') AS "uuid",
       json_extract_string(j, '$.name') AS "name",
       json_extract_string(j, '$.provision_state') AS "provision_state",
       json_extract_string(j, '$.power_state') AS "power_state",
       coalesce(json_extract_string(j, '$.maintenance') IN ('1', 'true'), false) AS "maintenance",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.updated_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.updated_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.updated_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "updated_at"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_ironic_nodes))) n
JOIN (SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
       json_extract_string(j, '$.id') AS "id",
       json_extract_string(j, '$.hypervisor_hostname') AS "hypervisor_hostname",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.created_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.created_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.created_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "created_at"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_blazar_computehosts))) h ON n.uuid = h.hypervisor_hostname
JOIN (SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
       json_extract_string(j, '$.id') AS "id",
       json_extract_string(j, '$.computehost_id') AS "computehost_id",
       json_extract_string(j, '$.property_id') AS "property_id",
       json_extract_string(j, '$.capability_value') AS "capability_value",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.created_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.created_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.created_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "created_at",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.updated_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.updated_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.updated_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "updated_at"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_blazar_extra_capabilities))) c ON h.id = c.computehost_id
JOIN (SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
       json_extract_string(j, '$.id') AS "id",
       json_extract_string(j, '$.property_name') AS "property_name"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_blazar_resource_properties))) p ON c.property_id = p.id
WHERE p.property_name IN ('node_type', 'placement.rack', 'architecture.platform_type', 'main_memory.ram_size', 'architecture.smt_size', 'architecture.smp_size', 'storage_devices.0.size')
) GROUP BY node_uuid
), m AS (
SELECT node_uuid, map_from_entries(list(struct_pack(k := property_name, v := capability_value) ORDER BY property_name)) AS properties
FROM (SELECT * FROM (
SELECT n.uuid AS node_uuid, n.audit_id AS node_audit_id, h.audit_id AS host_audit_id, c.audit_id AS cap_audit_id, p.audit_id AS prop_audit_id,
       n.audit_changed_at AS node_time, n.maintenance, h.created_at AS host_created_at, c.audit_changed_at AS cap_time,
       p.property_name, c.capability_value
FROM (SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS "id",
       json_extract_string(j, '$.uuid') AS "uuid",
       json_extract_string(j, '$.name') AS "name",
       json_extract_string(j, '$.provision_state') AS "provision_state",
       json_extract_string(j, '$.power_state') AS "power_state",
       coalesce(json_extract_string(j, '$.maintenance') IN ('1', 'true'), false) AS "maintenance",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.updated_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.updated_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.updated_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "updated_at"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_ironic_nodes))) n
JOIN (SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
       json_extract_string(j, '$.id') AS "id",
       json_extract_string(j, '$.hypervisor_hostname') AS "hypervisor_hostname",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.created_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.created_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.created_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "created_at"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_blazar_computehosts))) h ON n.uuid = h.hypervisor_hostname
JOIN (SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
       json_extract_string(j, '$.id') AS "id",
       json_extract_string(j, '$.computehost_id') AS "computehost_id",
       json_extract_string(j, '$.property_id') AS "property_id",
       json_extract_string(j, '$.capability_value') AS "capability_value",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.created_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.created_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.created_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "created_at",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.updated_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.updated_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.updated_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "updated_at"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_blazar_extra_capabilities))) c ON h.id = c.computehost_id
JOIN (SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
       json_extract_string(j, '$.id') AS "id",
       json_extract_string(j, '$.property_name') AS "property_name"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_blazar_resource_properties))) p ON c.property_id = p.id
WHERE p.property_name IN ('node_type', 'placement.rack', 'architecture.platform_type', 'main_memory.ram_size', 'architecture.smt_size', 'architecture.smp_size', 'storage_devices.0.size')
) QUALIFY row_number() OVER (PARTITION BY node_uuid, property_name ORDER BY node_audit_id DESC, host_audit_id DESC, cap_audit_id DESC, prop_audit_id DESC) = 1)
GROUP BY node_uuid
), s AS (
SELECT node_uuid, node_time, maintenance, first(property_name ORDER BY node_audit_id, host_audit_id, cap_audit_id, prop_audit_id) AS first_property,
       first(capability_value ORDER BY node_audit_id, host_audit_id, cap_audit_id, prop_audit_id) AS first_value
FROM (
SELECT n.uuid AS node_uuid, n.audit_id AS node_audit_id, h.audit_id AS host_audit_id, c.audit_id AS cap_audit_id, p.audit_id AS prop_audit_id,
       n.audit_changed_at AS node_time, n.maintenance, h.created_at AS host_created_at, c.audit_changed_at AS cap_time,
       p.property_name, c.capability_value
FROM (SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS "id",
       json_extract_string(j, '$.uuid') AS "uuid",
       json_extract_string(j, '$.name') AS "name",
       json_extract_string(j, '$.provision_state') AS "provision_state",
       json_extract_string(j, '$.power_state') AS "power_state",
       coalesce(json_extract_string(j, '$.maintenance') IN ('1', 'true'), false) AS "maintenance",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.updated_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.updated_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.updated_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "updated_at"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_ironic_nodes))) n
JOIN (SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
       json_extract_string(j, '$.id') AS "id",
       json_extract_string(j, '$.hypervisor_hostname') AS "hypervisor_hostname",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.created_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.created_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.created_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "created_at"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_blazar_computehosts))) h ON n.uuid = h.hypervisor_hostname
JOIN (SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
       json_extract_string(j, '$.id') AS "id",
       json_extract_string(j, '$.computehost_id') AS "computehost_id",
       json_extract_string(j, '$.property_id') AS "property_id",
       json_extract_string(j, '$.capability_value') AS "capability_value",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.created_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.created_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.created_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "created_at",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.updated_at'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(json_extract_string(j, '$.updated_at'), 1, 19), 'T', ' ') || regexp_extract(json_extract_string(j, '$.updated_at'), '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS "updated_at"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_blazar_extra_capabilities))) c ON h.id = c.computehost_id
JOIN (SELECT audit_id, audit_event_type, CAST(audit_changed_at AS TIMESTAMP) AS audit_changed_at,
       json_extract_string(j, '$.id') AS "id",
       json_extract_string(j, '$.property_name') AS "property_name"
FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM (SELECT DISTINCT ON (audit_id) * FROM audit_blazar_resource_properties))) p ON c.property_id = p.id
WHERE p.property_name IN ('node_type', 'placement.rack', 'architecture.platform_type', 'main_memory.ram_size', 'architecture.smt_size', 'architecture.smp_size', 'storage_devices.0.size')
) GROUP BY node_uuid, node_time, maintenance
)
SELECT t.create_time AS event_time, t.node_uuid AS host, 'CREATE' AS event, m.properties FROM t JOIN m USING (node_uuid) WHERE t.create_time IS NOT NULL
UNION ALL
SELECT t.update_time, t.node_uuid, 'UPDATE', m.properties FROM t JOIN m USING (node_uuid) WHERE t.update_time IS NOT NULL
UNION ALL
SELECT node_time, node_uuid, CASE WHEN maintenance THEN 'DISABLE' ELSE 'ENABLE' END, MAP([first_property], [first_value]) FROM s
