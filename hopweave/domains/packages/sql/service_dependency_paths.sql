WITH RECURSIVE trails (visited, used) AS (
    SELECT [package_name], []::VARCHAR[][] FROM packages WHERE kind = 'service'
    UNION ALL
    SELECT list_append(visited, dst), list_append(used, [src, dst])
    FROM trails JOIN dependency_edges ON src = visited[-1]
    WHERE len(used) < 10 AND NOT list_contains(used, [src, dst])
)
SELECT array_to_string(visited, '>') AS path, visited[1] AS service, visited[-1] AS package_name,
       len(used)::INTEGER AS hops
FROM trails
WHERE hops > 0
