WITH stocks AS (
    SELECT product_id, location_id, coalesce(sum(quantity), 0)::BIGINT AS stock
    FROM logistics_inventory JOIN logistics_locations USING (location_id)
    WHERE product_id IS NOT NULL
    GROUP BY ALL
), offers AS (
    SELECT product_id, to_location_id AS location_id, from_location_id AS source, distance, stock AS source_stock
    FROM stocks JOIN known_legs ON from_location_id = location_id
    WHERE stock > 0 AND isfinite(distance)
)
SELECT product_id, location_id, stock, count(DISTINCT source) AS sources,
       first(source ORDER BY distance, source) AS source_location_id, min(distance) AS distance,
       first(source_stock ORDER BY distance, source) AS source_stock
FROM stocks LEFT JOIN offers USING (product_id, location_id)
WHERE stock <= 0
GROUP BY product_id, location_id, stock
