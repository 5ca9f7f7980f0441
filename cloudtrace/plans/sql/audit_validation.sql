-- Profile of every change log: rows, distinct ids, replays, late captures, undecodable payloads and times.
WITH stored AS (
  SELECT 'audit_nova_instances' AS table_name, audit_id, CAST(audit_changed_at AS TIMESTAMP) AS t, data FROM audit_nova_instances
  UNION ALL
  SELECT 'audit_nova_instance_actions' AS table_name, audit_id, CAST(audit_changed_at AS TIMESTAMP) AS t, data FROM audit_nova_instance_actions
  UNION ALL
  SELECT 'audit_nova_instance_actions_events' AS table_name, audit_id, CAST(audit_changed_at AS TIMESTAMP) AS t, data FROM audit_nova_instance_actions_events
  UNION ALL
  SELECT 'audit_nova_compute_nodes' AS table_name, audit_id, CAST(audit_changed_at AS TIMESTAMP) AS t, data FROM audit_nova_compute_nodes
  UNION ALL
  SELECT 'audit_nova_services' AS table_name, audit_id, CASE WHEN regexp_full_match(audit_changed_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(audit_changed_at, 1, 19), 'T', ' ') || regexp_extract(audit_changed_at, '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS t, data FROM audit_nova_services
  UNION ALL
  SELECT 'audit_ironic_nodes' AS table_name, audit_id, CAST(audit_changed_at AS TIMESTAMP) AS t, data FROM audit_ironic_nodes
  UNION ALL
  SELECT 'audit_blazar_computehosts' AS table_name, audit_id, CAST(audit_changed_at AS TIMESTAMP) AS t, data FROM audit_blazar_computehosts
  UNION ALL
  SELECT 'audit_blazar_extra_capabilities' AS table_name, audit_id, CAST(audit_changed_at AS TIMESTAMP) AS t, data FROM audit_blazar_extra_capabilities
  UNION ALL
  SELECT 'audit_blazar_resource_properties' AS table_name, audit_id, CAST(audit_changed_at AS TIMESTAMP) AS t, data FROM audit_blazar_resource_properties),
ids AS (SELECT table_name, audit_id, count(*) AS copies, any_value(t) AS t, any_value(data) AS data
        FROM stored GROUP BY table_name, audit_id),
flagged AS (
  SELECT *, max(t) OVER (PARTITION BY table_name ORDER BY audit_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM ids)
SELECT table_name, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_ids, CAST(sum(copies) - count(*) AS BIGINT) AS replayed,
       count(*) FILTER (WHERE t < max_before) AS late,
       count(*) FILTER (WHERE (CASE WHEN json_valid(data) THEN json_type(data) END) IS DISTINCT FROM 'OBJECT') AS bad_json,
       count(*) FILTER (WHERE t IS NULL) AS bad_time
FROM flagged GROUP BY table_name
