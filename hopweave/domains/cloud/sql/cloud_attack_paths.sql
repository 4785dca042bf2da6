SELECT vm_instance_id, public_ip_id, port_range AS open_port, m.vm_name, ip_address, name AS assigned_role,
       count(DISTINCT resource_id) AS sensitive_resources,
       list_sort(list_distinct(list(resource_name)))[:5] AS sample_resources
FROM cloud_exposed_machines m
JOIN cloud_open_management_ports USING (vm_instance_id)
JOIN csv_cloud_Roles USING (role_id)
JOIN cloud_sensitive_reach USING (role_id)
GROUP BY ALL
