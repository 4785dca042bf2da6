WITH kept AS (
    SELECT DISTINCT package_name, list_max(severities) AS severity, unnest(maintainers) AS maintainer
    FROM packages
    WHERE kind = 'package'
)
SELECT service, own.package_name, maintainer, min_hops, count(*) AS vulnerable_packages,
       max(other.severity) AS max_severity
FROM (SELECT service, package_name, min(hops) AS min_hops FROM service_dependency_paths GROUP BY ALL)
JOIN kept own USING (package_name)
JOIN kept other USING (maintainer)
WHERE other.package_name != own.package_name AND other.severity IS NOT NULL
GROUP BY ALL
