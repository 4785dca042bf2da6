WITH mutual AS (
    SELECT there.dependent, there.dependency
    FROM dependency_distances there
    JOIN dependency_distances back ON back.dependent = there.dependency AND back.dependency = there.dependent
)
SELECT package_name, coalesce(min(dependency), package_name) AS component_id, count(*) AS component_size,
       count(dependency) > 0 AS on_cycle
FROM packages LEFT JOIN mutual ON dependent = package_name
GROUP BY package_name
