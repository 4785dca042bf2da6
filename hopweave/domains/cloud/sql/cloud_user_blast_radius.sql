WITH RECURSIVE usable (user_id, role_id, assumptions) AS (
    SELECT user_id, role_id, 0
    FROM csv_cloud_UserRoleAssumption JOIN csv_cloud_Users USING (user_id) JOIN csv_cloud_Roles USING (role_id)
    UNION
    SELECT user_id, to_role_id, assumptions + 1
    FROM usable u
    JOIN csv_cloud_RoleAssumeRole ON from_role_id = u.role_id
    JOIN csv_cloud_Roles r ON r.role_id = to_role_id
    WHERE assumptions < 3
), reached AS (
    SELECT user_id, resource_id, sensitivity, min(assumptions) AS assumptions
    FROM usable JOIN csv_cloud_RoleResourceAccess USING (role_id) JOIN csv_cloud_Resources USING (resource_id)
    GROUP BY ALL
)
SELECT user_id, sensitivity, count(*) AS resources, count(*) FILTER (assumptions = 0) AS direct_resources,
       max(assumptions) AS longest_chain
FROM reached
GROUP BY ALL
