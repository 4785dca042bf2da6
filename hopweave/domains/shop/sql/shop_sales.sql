-- The items of orders with a known customer.
SELECT i.*, purchased_at, city AS buyer_city FROM csv_shop_order_items i JOIN shop_tables_build USING (order_id)
