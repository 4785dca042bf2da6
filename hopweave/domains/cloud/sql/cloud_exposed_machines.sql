-- Each machine, public address and gateway that expose it.
SELECT DISTINCT vm_instance_id, public_ip_id, internet_gateway_id, vm.name AS vm_name, ip_address,
       vpc.name AS vpc_name, gateway.name AS gateway_name, security_group_id, role_id
FROM csv_cloud_VMInstances vm
JOIN csv_cloud_NetworkInterfaces USING (network_interface_id)
JOIN csv_cloud_PublicIPs USING (network_interface_id)
JOIN csv_cloud_Subnets USING (subnet_id)
JOIN csv_cloud_VPCs vpc USING (vpc_id)
JOIN csv_cloud_InternetGatewayVPC USING (vpc_id)
JOIN csv_cloud_InternetGateways gateway USING (internet_gateway_id)
