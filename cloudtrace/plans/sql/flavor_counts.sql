-- Registered instances per named flavor.
SELECT FLAVOR, count(*) AS COUNT FROM (
SELECT r.uuid, r.vcpus, r.memory_mb, r.root_gb, f.name AS FLAVOR
FROM (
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
) r LEFT JOIN (VALUES ('m1.tiny', 1, 512, 1), ('m1.small', 1, 2048, 20), ('m1.medium', 2, 4096, 40),
        ('storage.medium', 1, 4096, 2048), ('m1.large', 4, 8192, 80), ('m1.xlarge', 8, 16384, 160),
        ('m1.xxlarge', 8, 32768, 160), ('m1.xxxlarge', 16, 32768, 160)) AS f(name, v, m, d) ON r.vcpus = f.v AND r.memory_mb = f.m AND r.root_gb = f.d
) WHERE FLAVOR IS NOT NULL GROUP BY FLAVOR ORDER BY COUNT DESC, FLAVOR
