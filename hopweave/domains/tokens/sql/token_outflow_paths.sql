WITH RECURSIVE trails (visited, used, last_amount) AS (
    SELECT ['0xc011ec70c011ec70c011ec70c011ec70c011ec70'], []::VARCHAR[], NULL::DOUBLE
    UNION ALL
    SELECT list_append(visited, to_address), list_append(used, id), amount
    FROM trails JOIN token_edges ON from_address = visited[-1]
    WHERE is_stable AND len(used) < 3 AND NOT list_contains(used, id)
)
SELECT array_to_string(used, '>') AS transfers, array_to_string(visited, '>') AS addresses, len(used)::INTEGER AS hops,
       visited[-1] AS end_address, last_amount
FROM trails
WHERE hops > 0
