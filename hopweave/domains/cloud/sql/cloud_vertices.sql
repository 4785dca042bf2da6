-- Every vertex with its properties as text.
SELECT label, label || '[' || id || ']' AS element_id, map_concat(MAP {'id': id}, properties) AS properties
FROM (
    SELECT 'User' AS label, user_id::VARCHAR AS id,
           MAP {'username': username, 'account_status': account_status,
                'last_login': strftime(last_login, '%Y-%m-%d %H:%M:%S')} AS properties
    FROM csv_cloud_Users
    UNION ALL SELECT 'InternetGateway', internet_gateway_id, MAP {'name': name, 'region': region}
    FROM csv_cloud_InternetGateways
    UNION ALL SELECT 'VPC', vpc_id, MAP {'name': name} FROM csv_cloud_VPCs
    UNION ALL SELECT 'Subnet', subnet_id, MAP {'name': name} FROM csv_cloud_Subnets
    UNION ALL SELECT 'SecurityGroup', security_group_id, MAP {'name': name} FROM csv_cloud_SecurityGroups
    UNION ALL SELECT 'NetworkInterface', network_interface_id, MAP {'name': name} FROM csv_cloud_NetworkInterfaces
    UNION ALL SELECT 'VMInstance', vm_instance_id, MAP {'name': name, 'availability_zone': availability_zone}
    FROM csv_cloud_VMInstances
    UNION ALL SELECT 'Role', role_id, MAP {'name': name} FROM csv_cloud_Roles
    UNION ALL SELECT 'Resource', resource_id, MAP {'name': name, 'type': type, 'sensitivity': sensitivity}
    FROM csv_cloud_Resources
    UNION ALL SELECT 'PublicIP', public_ip_id, MAP {'ip_address': ip_address} FROM csv_cloud_PublicIPs
    UNION ALL SELECT 'IngressRule', ingress_rule_id,
                     MAP {'protocol': protocol, 'port_range': port_range, 'source': source}
    FROM csv_cloud_IngressRules
)
