-- The edges whose ends both exist, between element ids.
SELECT 'request' AS label, 'servicenode[' || node_id || ']' AS src, 'loadbalancer[' || balancer_id || ']' AS dst
FROM csv_network_request
JOIN csv_network_servicenode USING (node_id)
JOIN csv_network_loadbalancer USING (balancer_id)
UNION ALL
SELECT 'distribute', 'loadbalancer[' || balancer_id || ']', 'servicenode[' || node_id || ']'
FROM csv_network_distribute
JOIN csv_network_servicenode USING (node_id)
JOIN csv_network_loadbalancer USING (balancer_id)
