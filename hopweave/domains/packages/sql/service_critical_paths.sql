WITH RECURSIVE routes (visited) AS (
    SELECT [package_name] FROM packages WHERE kind = 'service'
    UNION ALL
    SELECT list_append(visited, dst) FROM routes JOIN dependency_edges ON src = visited[-1]
    WHERE len(visited) <= 6 AND NOT list_contains(visited, dst)
)
SELECT array_to_string(visited, '>') AS path, visited[1] AS service, visited[2] AS direct_dependency, package_name,
       list_max(severities) AS max_severity, (len(visited) - 1)::INTEGER AS hops
FROM routes JOIN packages ON package_name = visited[-1]
WHERE hops > 0 AND max_severity >= 9
