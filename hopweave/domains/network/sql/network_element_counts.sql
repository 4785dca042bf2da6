SELECT 'servicenode' AS label, 'vertex' AS kind, count(*) AS elements FROM csv_network_servicenode
UNION ALL SELECT 'loadbalancer', 'vertex', count(*) FROM csv_network_loadbalancer
UNION ALL SELECT 'request', 'edge', count(*) FROM network_links WHERE label = 'request'
UNION ALL SELECT 'distribute', 'edge', count(*) FROM network_links WHERE label = 'distribute'
