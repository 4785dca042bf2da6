SELECT vm_instance_id, role_id, r.name AS role_name, count(*) OVER (PARTITION BY vm_instance_id) AS permission_count,
       resource_id::DECIMAL(20, 0) AS resource_id, res.name AS resource_name
FROM csv_cloud_VMInstances
JOIN csv_cloud_Roles r USING (role_id)
JOIN csv_cloud_RoleResourceAccess USING (role_id)
JOIN csv_cloud_Resources res USING (resource_id)
QUALIFY permission_count > 4
