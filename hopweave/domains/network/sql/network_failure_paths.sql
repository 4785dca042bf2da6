WITH RECURSIVE walks (start_node_id, visited) AS (
    SELECT node_id, ['servicenode[' || node_id || ']'] FROM csv_network_servicenode WHERE status = 'failed'
    UNION ALL
    SELECT start_node_id, list_append(visited, dst) FROM walks JOIN network_links ON src = visited[-1]
    WHERE len(visited) <= 3 AND NOT list_contains(visited, dst)
)
SELECT array_to_string(visited, '>') AS path, start_node_id, visited[-1] AS end_element,
       (len(visited) - 1)::INTEGER AS hops, count(*) AS routes
FROM walks
GROUP BY start_node_id, visited
