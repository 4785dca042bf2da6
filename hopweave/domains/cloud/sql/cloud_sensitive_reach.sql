-- The sensitive resources that each role reaches by assuming up to three further roles.
WITH RECURSIVE assumed (first_role, role_id, hops) AS (
    SELECT role_id, role_id, 0 FROM csv_cloud_Roles
    UNION
    SELECT first_role, to_role_id, hops + 1
    FROM assumed a
    JOIN csv_cloud_RoleAssumeRole ON from_role_id = a.role_id
    JOIN csv_cloud_Roles r ON r.role_id = to_role_id
    WHERE hops < 3
)
SELECT DISTINCT first_role AS role_id, resource_id, name AS resource_name
FROM assumed JOIN csv_cloud_RoleResourceAccess USING (role_id) JOIN csv_cloud_Resources USING (resource_id)
WHERE sensitivity IN ('pii', 'secret')
