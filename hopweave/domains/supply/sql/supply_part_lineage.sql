SELECT * FROM (
    SELECT format('Part[{}]>Order[{}]', p_partkey, o_orderkey) AS path, p_partkey, 'order' AS shape, 1 AS hops
    FROM used_parts
    UNION ALL
    SELECT format('Part[{}]>Order[{}]>Customer[{}]>Nation[{}]', p_partkey, o_orderkey, c_custkey, n_nationkey),
           p_partkey, 'demand', 3
    FROM used_parts JOIN nation ON n_nationkey = c_nationkey
    UNION ALL
    SELECT format('Part[{}]>Supplier[{}]>Nation[{}]>Region[{}]', p_partkey, s_suppkey, n_nationkey, r_regionkey),
           p_partkey, 'supply', 3
    FROM supplied_parts JOIN nation ON n_nationkey = s_nationkey JOIN region ON r_regionkey = n_regionkey
)
WHERE p_partkey IN (SELECT p_partkey FROM supply_part_rankings WHERE ranking = 'best')
