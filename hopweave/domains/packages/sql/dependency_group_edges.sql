-- The dependencies between different groups of mutually dependent artifacts. They form no cycle.
SELECT DISTINCT needing.component_id AS dependent, needed.component_id AS dependency
FROM dependency_edges
JOIN package_dependency_cycles needing ON needing.package_name = src
JOIN package_dependency_cycles needed ON needed.package_name = dst
WHERE needing.component_id <> needed.component_id
