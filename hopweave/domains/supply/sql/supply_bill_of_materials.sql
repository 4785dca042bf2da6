SELECT DISTINCT o_orderkey, p_name, s_name,
       format('Order[{}]>Part[{}]>Supplier[{}]', o_orderkey, p_partkey, s_suppkey) AS path
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
JOIN part ON p_partkey = l_partkey
JOIN supplier ON s_suppkey = l_suppkey
