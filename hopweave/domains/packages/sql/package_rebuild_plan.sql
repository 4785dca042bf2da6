WITH RECURSIVE flawed AS (
    SELECT package_name FROM packages WHERE kind = 'package' AND list_max(severities) >= 9
), affected (package_name, hops) AS (
    SELECT package_name, 0 FROM flawed
    UNION ALL
    SELECT dependent, hops FROM dependency_distances JOIN flawed ON package_name = dependency
), chains (component_id, wave) AS (
    SELECT component_id, 0 FROM package_dependency_cycles JOIN flawed USING (package_name)
    UNION
    SELECT dependent, wave + 1 FROM chains JOIN dependency_group_edges ON dependency = component_id
)
SELECT package_name, kind, min(hops) AS hops_to_flaw, component_id, max(wave) AS wave
FROM affected
JOIN packages USING (package_name)
JOIN package_dependency_cycles USING (package_name)
JOIN chains USING (component_id)
GROUP BY ALL
