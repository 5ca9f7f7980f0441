-- Server listings joined to their action documents, one row per action event.
SELECT s.id AS server_id, s.name, s.user_id, s.project_id, s.hypervisor_hostname,
       s.flavor.vcpus AS vcpus, s.flavor.ram AS ram, s.flavor.disk AS disk, s.listing,
       a.request_id, a.action, e.event AS event,
       CASE WHEN regexp_full_match(e.start_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(e.start_time, 1, 19), 'T', ' ') || regexp_extract(e.start_time, '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS start_time,
       CASE WHEN regexp_full_match(e.finish_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(e.finish_time, 1, 19), 'T', ' ') || regexp_extract(e.finish_time, '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS finish_time,
       e.result AS result
FROM api_servers s
JOIN (SELECT server_id, request_id, action, unnest(events) AS e FROM api_actions) a ON s.id = a.server_id
