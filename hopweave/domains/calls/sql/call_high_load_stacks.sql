WITH RECURSIVE stacks (history_id, calls, end_com_id) AS (
    SELECT history_id, [invocation_id], to_com_id FROM invocations
    WHERE history_id IS NOT NULL AND cpu_usage > 0.998 AND NOT isnan(cpu_usage)
    UNION ALL
    SELECT s.history_id, list_append(calls, invocation_id), to_com_id
    FROM stacks s JOIN invocations ON parent_id = calls[-1]
    WHERE NOT list_contains(calls, invocation_id)
)
SELECT calls[1] AS start_id, calls[-1] AS end_id, history_id, (len(calls) - 1)::INTEGER AS depth, end_com_id,
       array_to_string(calls, '>') AS path
FROM stacks
WHERE depth > 0
