SELECT r_name, p_partkey, min(s_suppkey) AS s_suppkey,
       (SELECT count(*) FROM used_parts u WHERE u.p_partkey = s.p_partkey) AS dependent_orders
FROM supplied_parts s JOIN nation ON n_nationkey = s_nationkey JOIN region ON r_regionkey = n_regionkey
GROUP BY r_name, p_partkey
HAVING count(*) = 1
