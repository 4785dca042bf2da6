WITH entries AS (
    SELECT 'location' AS ranking, coalesce(city, 'unknown') || ', ' || coalesce(state, 'unknown') AS entry
    FROM shop_sales JOIN csv_shop_sellers USING (seller_id)
    UNION ALL
    SELECT 'category', category FROM shop_sales JOIN csv_shop_products USING (product_id) WHERE category IS NOT NULL
)
SELECT ranking, entry, (row_number() OVER (PARTITION BY ranking ORDER BY count(*) DESC, entry))::INTEGER AS place,
       count(*) AS sale_count
FROM entries
GROUP BY ranking, entry
QUALIFY place <= 10
