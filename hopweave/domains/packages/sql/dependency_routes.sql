-- Every dependency path of one to six edges that visits nothing twice.
WITH RECURSIVE routes (visited) AS (
    SELECT [package_name] FROM packages
    UNION ALL
    SELECT list_append(visited, dst) FROM routes JOIN dependency_edges ON src = visited[-1]
    WHERE len(visited) <= 6 AND NOT list_contains(visited, dst)
)
SELECT visited[1] AS dependent, visited[-1] AS dependency, (len(visited) - 1)::INTEGER AS hops
FROM routes WHERE hops > 0
