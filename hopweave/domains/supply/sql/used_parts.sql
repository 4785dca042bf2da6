-- Each known order and known part that an order line names together, with the customer if known.
SELECT DISTINCT o_orderkey, p_partkey, c_custkey, c_nationkey, c_mktsegment
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
JOIN part ON p_partkey = l_partkey
LEFT JOIN customer ON c_custkey = o_custkey
