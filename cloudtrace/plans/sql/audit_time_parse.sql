-- Stored and parsed start/finish times of action events.
SELECT audit_id, start_text, CASE WHEN regexp_full_match(start_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(start_text, 1, 19), 'T', ' ') || regexp_extract(start_text, '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS start_time, finish_text, CASE WHEN regexp_full_match(finish_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(replace(substr(finish_text, 1, 19), 'T', ' ') || regexp_extract(finish_text, '^.{19}(\.\d{1,6})', 1) AS TIMESTAMP) END AS finish_time
FROM (SELECT DISTINCT ON (audit_id) audit_id,
             json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.start_time') AS start_text,
             json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.finish_time') AS finish_text
      FROM audit_nova_instance_actions_events)
