WITH RECURSIVE routes (id, route) AS (
    SELECT id, id::VARCHAR FROM depot_distances WHERE hops = 0
    UNION ALL
    SELECT d.id, route || '>' || d.id FROM routes r JOIN depot_distances d ON d.previous = r.id AND d.hops > 0
)
SELECT customer_id, location_id, depot AS depot_location_id, route, hops AS legs, cost / 1000 AS distance
FROM logistics_customers LEFT JOIN depot_distances d ON d.id = location_id LEFT JOIN routes r ON r.id = d.id
