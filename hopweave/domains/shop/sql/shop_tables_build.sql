WITH persons AS (
    SELECT * EXCLUDE (customer_id) FROM csv_shop_customers
    QUALIFY customer_id = min(customer_id) OVER (PARTITION BY customer_unique_id)
)
SELECT order_id, status, purchased_at, customer_unique_id, p.zip_prefix, p.city, p.state,
       (SELECT coalesce(list(i.order_id || '-' || order_item_id ORDER BY order_item_id), [])
        FROM csv_shop_order_items i WHERE i.order_id = o.order_id) AS item_ids,
       (SELECT coalesce(list(m.order_id || '-' || payment_sequential ORDER BY payment_sequential), [])
        FROM csv_shop_order_payments m WHERE m.order_id = o.order_id) AS payment_ids
FROM csv_shop_orders o JOIN csv_shop_customers USING (customer_id) LEFT JOIN persons p USING (customer_unique_id)
