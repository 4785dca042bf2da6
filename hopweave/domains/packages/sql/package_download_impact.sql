SELECT p.package_name, count(dependent) AS dependents,
       coalesce(sum(d.weekly_downloads) FILTER (hops = 1), 0)::DECIMAL(38, 0) AS direct_downloads,
       coalesce(sum(d.weekly_downloads), 0)::DECIMAL(38, 0) AS affected_downloads
FROM packages p
LEFT JOIN dependency_distances ON dependency = p.package_name AND dependent != dependency
LEFT JOIN packages d ON d.package_name = dependent
WHERE p.kind = 'package'
GROUP BY ALL
