SELECT own.package_name, own.component_id, hops AS cycle_length, count(*) AS circular_dependencies
FROM package_dependency_cycles own
JOIN dependency_distances ON dependent = own.package_name AND dependency = own.package_name
JOIN dependency_edges ON src = own.package_name
JOIN package_dependency_cycles other ON other.package_name = dst AND other.component_id = own.component_id
GROUP BY ALL
