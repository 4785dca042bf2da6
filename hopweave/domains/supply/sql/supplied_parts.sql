-- Each known supplier and known part that an order line names together.
SELECT DISTINCT s_suppkey, s_nationkey, p_partkey
FROM lineitem JOIN supplier ON s_suppkey = l_suppkey JOIN part ON p_partkey = l_partkey
