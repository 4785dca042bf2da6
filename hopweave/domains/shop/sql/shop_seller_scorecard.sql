WITH revenues AS (
    SELECT seller_id, coalesce(sum(price) FILTER (year(purchased_at) = 2017), 0)::DECIMAL(18, 2) AS revenue_2017
    FROM shop_sales JOIN csv_shop_sellers USING (seller_id)
    GROUP BY seller_id
), scores AS (
    SELECT seller_id, count(score) AS ratings, sum(score)::DOUBLE / count(score) AS mean_score
    FROM shop_sales LEFT JOIN csv_shop_order_reviews USING (order_id)
    GROUP BY seller_id
)
SELECT *, CASE WHEN mean_score IS NOT NULL AND row_number() OVER rated <= 10
               THEN (row_number() OVER rated)::INTEGER END AS rating_place
FROM revenues JOIN scores USING (seller_id)
WINDOW rated AS (ORDER BY mean_score DESC NULLS LAST, seller_id)
