WITH entries AS (
    SELECT package_name, 'build' AS entry_kind, entry.start_time AS happened_at, entry.status, entry.build_id,
           NULL AS environment, entry_no
    FROM (SELECT package_name, unnest(builds) AS entry, generate_subscripts(builds, 1) AS entry_no FROM packages)
    WHERE entry IS NOT NULL
    UNION ALL
    SELECT package_name, 'deployment', entry.deployed_time, entry.status, NULL, entry.environment, entry_no
    FROM (
        SELECT package_name, unnest(deployments) AS entry, generate_subscripts(deployments, 1) AS entry_no FROM packages
    )
    WHERE entry IS NOT NULL
)
SELECT package_name, (row_number() OVER history)::INTEGER AS step_no, entry_kind, happened_at, status, build_id,
       environment, lag(status) OVER history AS previous_status
FROM entries
WINDOW history AS (PARTITION BY package_name ORDER BY happened_at NULLS LAST, entry_kind, entry_no)
