-- Every row that could be an edge, and whether both its ends are vertices.
WITH links (label, from_label, from_key, to_label, to_key) AS (
    SELECT 'GATEWAY_TO', 'InternetGateway', internet_gateway_id, 'VPC', vpc_id::HUGEINT
    FROM csv_cloud_InternetGatewayVPC
    UNION ALL SELECT 'ALLOWS_ACCESS_TO', 'Role', role_id, 'Resource', resource_id FROM csv_cloud_RoleResourceAccess
    UNION ALL SELECT 'CAN_ASSUME_ROLE', 'User', user_id, 'Role', role_id FROM csv_cloud_UserRoleAssumption
    UNION ALL SELECT 'CAN_ASSUME', 'Role', from_role_id, 'Role', to_role_id FROM csv_cloud_RoleAssumeRole
    UNION ALL SELECT 'ALLOWS_TRAFFIC_FROM', 'IngressRule', ingress_rule_id, 'InternetGateway', internet_gateway_id
    FROM csv_cloud_IngressRuleInternetGateway
    UNION ALL SELECT 'ACCESS', 'User', user_id, 'InternetGateway', internet_gateway_id
    FROM csv_cloud_UserInternetGatewayAccess
    UNION ALL SELECT 'ACCESS_RECORD', 'User', user_id, 'InternetGateway', internet_gateway_id
    FROM csv_cloud_UserInternetGatewayAccessLog
    UNION ALL SELECT 'CONTAINS', 'VPC', vpc_id, 'Subnet', subnet_id FROM csv_cloud_Subnets
    UNION ALL SELECT 'HOSTS_INTERFACE', 'Subnet', subnet_id, 'NetworkInterface', network_interface_id
    FROM csv_cloud_NetworkInterfaces
    UNION ALL SELECT 'PROTECTS', 'SecurityGroup', security_group_id, 'NetworkInterface', network_interface_id
    FROM csv_cloud_NetworkInterfaces
    UNION ALL SELECT 'ATTACHED_TO', 'NetworkInterface', network_interface_id, 'VMInstance', vm_instance_id
    FROM csv_cloud_VMInstances
    UNION ALL SELECT 'ASSIGNED_ROLE', 'VMInstance', vm_instance_id, 'Role', role_id FROM csv_cloud_VMInstances
    UNION ALL SELECT 'HAS_PUBLIC_IP', 'NetworkInterface', network_interface_id, 'PublicIP', public_ip_id
    FROM csv_cloud_PublicIPs
    UNION ALL SELECT 'HAS_RULE', 'SecurityGroup', security_group_id, 'IngressRule', ingress_rule_id
    FROM csv_cloud_IngressRules
)
SELECT label, from_label || '[' || from_key || ']' AS from_id, to_label || '[' || to_key || ']' AS to_id,
       coalesce(from_id IN (SELECT element_id FROM cloud_vertices)
                AND to_id IN (SELECT element_id FROM cloud_vertices), false) AS is_edge
FROM links
