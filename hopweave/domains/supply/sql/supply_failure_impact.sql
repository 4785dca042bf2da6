SELECT s_suppkey, count(DISTINCT p_partkey) AS parts, count(DISTINCT o_orderkey) AS affected_orders,
       count(DISTINCT c_custkey) AS affected_customers, count(c_custkey) AS paths
FROM supplier LEFT JOIN supplied_parts USING (s_suppkey) LEFT JOIN used_parts USING (p_partkey)
GROUP BY s_suppkey
