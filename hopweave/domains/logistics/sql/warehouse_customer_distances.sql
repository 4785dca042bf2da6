SELECT inventory_id, distance_id, customer_id, product_id, customer_name, from_location_id AS warehouse_location_id,
       to_location_id AS customer_location_id, distance,
       row_number() OVER (PARTITION BY product_id, customer_id ORDER BY distance NULLS LAST, inventory_id, distance_id)
           AS place
FROM logistics_inventory lot
JOIN known_legs ON from_location_id = lot.location_id
JOIN logistics_customers buyer ON buyer.location_id = to_location_id
WHERE product_id IS NOT NULL
