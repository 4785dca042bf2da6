WITH RECURSIVE chains (component_id, wave) AS (
    SELECT component_id, 0 FROM package_dependency_cycles
    UNION
    SELECT dependent, wave + 1 FROM chains JOIN dependency_group_edges ON dependency = component_id
)
SELECT package_name, component_id, max(wave) AS wave
FROM package_dependency_cycles JOIN chains USING (component_id)
GROUP BY ALL
