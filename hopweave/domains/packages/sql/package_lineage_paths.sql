WITH RECURSIVE steps AS (
    SELECT 'dependencies' AS direction, src, dst FROM dependency_edges
    UNION ALL
    SELECT 'dependents', dst, src FROM dependency_edges
), trails (direction, visited) AS (
    SELECT direction, [src, dst] FROM steps WHERE src != dst
    UNION ALL
    SELECT steps.direction, list_append(visited, dst)
    FROM trails JOIN steps ON steps.direction = trails.direction AND src = visited[-1]
    WHERE len(visited) <= 6 AND NOT list_contains(visited, dst)
)
SELECT direction, array_to_string(visited, '>') AS path, visited[1] AS package_name, visited[-1] AS end_name,
       kind AS end_kind, (len(visited) - 1)::INTEGER AS hops
FROM trails JOIN packages ON packages.package_name = visited[-1]
