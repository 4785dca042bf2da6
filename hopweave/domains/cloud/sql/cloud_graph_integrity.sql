WITH delivered (label, lines) AS (
    SELECT 'User', count(*) FROM lines_cloud_Users
    UNION ALL SELECT 'InternetGateway', count(*) FROM lines_cloud_InternetGateways
    UNION ALL SELECT 'VPC', count(*) FROM lines_cloud_VPCs
    UNION ALL SELECT 'Subnet', count(*) FROM lines_cloud_Subnets
    UNION ALL SELECT 'SecurityGroup', count(*) FROM lines_cloud_SecurityGroups
    UNION ALL SELECT 'NetworkInterface', count(*) FROM lines_cloud_NetworkInterfaces
    UNION ALL SELECT 'VMInstance', count(*) FROM lines_cloud_VMInstances
    UNION ALL SELECT 'Role', count(*) FROM lines_cloud_Roles
    UNION ALL SELECT 'Resource', count(*) FROM lines_cloud_Resources
    UNION ALL SELECT 'PublicIP', count(*) FROM lines_cloud_PublicIPs
    UNION ALL SELECT 'IngressRule', count(*) FROM lines_cloud_IngressRules
), edge_labels AS (
    SELECT unnest(['GATEWAY_TO', 'ALLOWS_ACCESS_TO', 'CAN_ASSUME_ROLE', 'CAN_ASSUME', 'ALLOWS_TRAFFIC_FROM', 'ACCESS',
                   'ACCESS_RECORD', 'CONTAINS', 'HOSTS_INTERFACE', 'PROTECTS', 'ATTACHED_TO', 'ASSIGNED_ROLE',
                   'HAS_PUBLIC_IP', 'HAS_RULE']) AS label
), touched AS (
    SELECT DISTINCT unnest([from_id, to_id]) AS touched_id FROM cloud_edge_rows WHERE is_edge
)
SELECT label, 'vertex' AS kind, count(element_id) AS elements, lines - count(element_id) AS repeated,
       count(element_id) - count(touched_id) AS isolated, 0::BIGINT AS null_ends, 0::BIGINT AS dangling
FROM delivered LEFT JOIN cloud_vertices USING (label) LEFT JOIN touched ON touched_id = element_id
GROUP BY label, lines
UNION ALL
SELECT label, 'edge', count(*) FILTER (is_edge),
       count(*) FILTER (is_edge) - count(DISTINCT (from_id, to_id)) FILTER (is_edge), 0,
       count(is_edge) FILTER (from_id IS NULL OR to_id IS NULL),
       count(*) FILTER (NOT is_edge AND from_id IS NOT NULL AND to_id IS NOT NULL)
FROM edge_labels LEFT JOIN cloud_edge_rows USING (label)
GROUP BY label
