WITH RECURSIVE vertices (element_id, label, name, failed) AS (
    SELECT 'servicenode[' || node_id || ']', 'servicenode', name, status = 'failed' FROM csv_network_servicenode
    UNION ALL SELECT 'loadbalancer[' || balancer_id || ']', 'loadbalancer', name, false FROM csv_network_loadbalancer
), steps AS (
    SELECT unnest([src, dst]) AS here, unnest([dst, src]) AS there FROM network_links
), near (element_id, hops) AS (
    SELECT element_id, 0 FROM vertices WHERE failed
    UNION SELECT there, hops + 1 FROM near JOIN steps ON here = element_id WHERE hops < 3
)
SELECT element_id, label, name, min(hops) AS hops FROM near JOIN vertices USING (element_id) GROUP BY ALL
