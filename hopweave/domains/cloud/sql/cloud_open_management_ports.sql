SELECT ingress_rule_id, vm_instance_id, security_group_id, port_range, network_interface_id, vm.name AS vm_name
FROM csv_cloud_IngressRules
JOIN csv_cloud_SecurityGroups USING (security_group_id)
JOIN csv_cloud_NetworkInterfaces USING (security_group_id)
JOIN csv_cloud_VMInstances vm USING (network_interface_id)
WHERE source = '0.0.0.0/0' AND port_range IN ('22', '3389')
