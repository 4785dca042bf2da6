SELECT network_interface_id, vm_instance_id, nic.name AS interface_name, vm.name AS vm_name
FROM csv_cloud_NetworkInterfaces nic
ANTI JOIN csv_cloud_SecurityGroups USING (security_group_id)
LEFT JOIN csv_cloud_VMInstances vm USING (network_interface_id)
