-- The instance trace of the stored API listings, masked with salt trace-salt-01.
SELECT CASE WHEN server_id IS NULL OR server_id = '' THEN '' ELSE substr(sha256('trace-salt-01' || server_id), 1, 32) END AS INSTANCE_UUID, event AS EVENT, start_time AS START_TIME,
       (epoch_us(start_time) - epoch_us(TIMESTAMP '2015-09-17 00:00:00')) / 1e6 AS START_SEC,
       finish_time AS FINISH_TIME, (epoch_us(finish_time) - epoch_us(TIMESTAMP '2015-09-17 00:00:00')) / 1e6 AS FINISH_SEC,
       (epoch_us(finish_time) - epoch_us(start_time)) / 1e6 AS EVENT_DURATION,
       result AS RESULT, CASE WHEN name IS NULL OR name = '' THEN '' ELSE substr(sha256('trace-salt-01' || name), 1, 32) END AS INSTANCE_NAME, CASE WHEN user_id IS NULL OR user_id = '' THEN '' ELSE substr(sha256('trace-salt-01' || user_id), 1, 32) END AS USER_ID,
       CASE WHEN project_id IS NULL OR project_id = '' THEN '' ELSE substr(sha256('trace-salt-01' || project_id), 1, 32) END AS PROJECT_ID, CASE WHEN nullif(hypervisor_hostname, '') IS NULL OR nullif(hypervisor_hostname, '') = '' THEN '' ELSE substr(sha256('trace-salt-01' || nullif(hypervisor_hostname, '')), 1, 32) END AS "HOST_NAME (PHYSICAL)",
       struct_pack(memory_mb := ram, root_gb := disk, vcpus := vcpus) AS PROPERTIES
FROM (SELECT s.id AS server_id, s.name, s.user_id, s.project_id, s.hypervisor_hostname,
       s.flavor.vcpus AS vcpus, s.flavor.ram AS ram, s.flavor.disk AS disk, s.listing,
       a.request_id, a.action, e.event AS event,
       CASE WHEN regexp_full_match(e.start_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(e.start_time, 1, 19), 'T', ' ') || regexp_extract(e.start_time, '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS start_time,
       CASE WHEN regexp_full_match(e.finish_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(e.finish_time, 1, 19), 'T', ' ') || regexp_extract(e.finish_time, '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS finish_time,
       e.result AS result
FROM api_servers s
JOIN (SELECT server_id, request_id, action, unnest(events) AS e FROM api_actions) a ON s.id = a.server_id
)
WHERE finish_time IS NOT NULL
