WITH pairs AS (
    SELECT dependent, dependency, kind = 'service' AS is_service, min(hops) AS hops
    FROM dependency_routes JOIN packages ON package_name = dependent
    GROUP BY ALL
)
SELECT package_name, count(*) FILTER (hops = 1) AS direct_dependents, count(dependent) AS all_dependents,
       count(*) FILTER (is_service) AS dependent_services, coalesce(max(hops), 0) AS farthest
FROM packages LEFT JOIN pairs ON dependency = package_name
WHERE kind = 'package'
GROUP BY package_name
