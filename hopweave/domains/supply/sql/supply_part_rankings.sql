WITH totals AS (
    SELECT p_partkey, p_name, coalesce(sum(l_quantity) FILTER (isfinite(l_quantity)), 0) AS quantity,
           count(DISTINCT l_orderkey) AS order_count
    FROM part LEFT JOIN lineitem ON l_partkey = p_partkey
    GROUP BY ALL
), entrants AS (
    SELECT 'best' AS ranking, -quantity AS measure, * FROM totals WHERE order_count > 0
    UNION ALL SELECT 'worst', quantity, * FROM totals WHERE order_count > 0
    UNION ALL SELECT 'bottleneck', -order_count, * FROM totals
)
SELECT ranking, (row_number() OVER (PARTITION BY ranking ORDER BY measure, p_partkey))::INTEGER AS place,
       p_partkey, p_name, quantity, order_count
FROM entrants
QUALIFY place <= 5
