WITH failures AS (
    SELECT * FROM (SELECT package_name, unnest(builds, recursive := true) FROM packages) WHERE status = 'failure'
)
SELECT dependent AS package_name, dependency, build_id, start_time, min(hops) AS min_hops, count(*) AS paths
FROM dependency_routes JOIN failures f ON f.package_name = dependency
WHERE dependent IN (SELECT own.package_name FROM failures own)
GROUP BY dependent, dependency, build_id, start_time
