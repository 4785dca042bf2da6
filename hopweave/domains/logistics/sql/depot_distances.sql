-- The best route from any depot to each location that has one.
WITH RECURSIVE stocks AS (
    SELECT location_id, sum(quantity) AS stock FROM logistics_inventory JOIN logistics_locations USING (location_id)
    GROUP BY ALL HAVING stock > 0
), best (id, cost, hops, depot, previous) USING KEY (id) AS (
    SELECT location_id, 0::BIGINT, 0, location_id, location_id
    FROM stocks WHERE stock >= 2 * (SELECT avg(stock) FROM stocks)
    UNION ALL
    SELECT dst, b.cost + toll, b.hops + 1, b.depot, src
    FROM best b JOIN shortest_legs ON src = b.id LEFT JOIN recurring.best held ON held.id = dst
    WHERE held.id IS NULL
       OR [b.cost + toll, b.hops + 1, b.depot, src] < [held.cost, held.hops, held.depot, held.previous]
    QUALIFY row_number() OVER (PARTITION BY dst ORDER BY b.cost + toll, b.hops, b.depot, src) = 1
)
SELECT * FROM best
