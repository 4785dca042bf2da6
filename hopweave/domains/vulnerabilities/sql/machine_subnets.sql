-- Every machine, with the subnet of its interface if both exist.
SELECT vm_instance_id, availability_zone, s.subnet_id
FROM csv_cloud_VMInstances
LEFT JOIN csv_cloud_NetworkInterfaces nic USING (network_interface_id)
LEFT JOIN csv_cloud_Subnets s ON s.subnet_id = nic.subnet_id
