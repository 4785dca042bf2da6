SELECT c_custkey, n_name, count(DISTINCT (o_orderkey, s_suppkey)) AS deliveries, count(DISTINCT s_suppkey) AS suppliers
FROM customer
JOIN orders ON o_custkey = c_custkey
JOIN lineitem ON l_orderkey = o_orderkey
JOIN supplier ON s_suppkey = l_suppkey
JOIN nation ON n_nationkey = s_nationkey
GROUP BY ALL
