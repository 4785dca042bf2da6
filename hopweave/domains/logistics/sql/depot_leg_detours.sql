-- `rest` is the least, over all customer locations, of the way on to one minus that location's own best distance.
WITH RECURSIVE onward (id, rest) USING KEY (id) AS (
    SELECT id, -cost FROM depot_distances WHERE id IN (SELECT location_id FROM logistics_customers)
    UNION ALL
    SELECT src, min(o.rest + toll)
    FROM onward o JOIN shortest_legs ON dst = o.id LEFT JOIN recurring.onward held ON held.id = src
    WHERE held.id IS NULL OR o.rest + toll < held.rest
    GROUP BY src
)
SELECT src AS from_location_id, dst AS to_location_id, toll / 1000 AS distance, depot AS depot_location_id,
       (cost + toll + rest) / 1000 AS least_detour
FROM shortest_legs JOIN depot_distances d ON d.id = src JOIN onward o ON o.id = dst
