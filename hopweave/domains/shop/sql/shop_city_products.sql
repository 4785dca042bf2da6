SELECT buyer_city AS city, product_id, count(*) AS sale_count,
       row_number() OVER (PARTITION BY buyer_city ORDER BY count(*) DESC, product_id) AS place
FROM shop_sales JOIN csv_shop_products USING (product_id)
WHERE buyer_city IS NOT NULL
GROUP BY buyer_city, product_id
