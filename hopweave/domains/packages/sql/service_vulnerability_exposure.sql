SELECT service, package_name, list_max(severities) AS max_severity,
       len([severity FOR severity IN severities IF severity > 5])::INTEGER AS vulnerabilities,
       hops AS min_hops, path AS example_path
FROM service_dependency_paths JOIN packages USING (package_name)
WHERE vulnerabilities > 0
QUALIFY row_number() OVER (PARTITION BY service, package_name ORDER BY hops, string_split(path, '>')) = 1
