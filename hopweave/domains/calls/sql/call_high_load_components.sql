SELECT history_id, to_com_id AS component_id, max(cpu_usage) AS cpu_usage, count(*) AS invocations,
       list(invocation_id ORDER BY invocation_id) AS invocation_ids
FROM invocations i
WHERE history_id IS NOT NULL AND to_com_id IS NOT NULL AND i.cpu_usage > 0.9 AND NOT isnan(i.cpu_usage)
GROUP BY history_id, to_com_id
