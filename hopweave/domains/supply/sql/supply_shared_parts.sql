SELECT a.c_mktsegment AS segment_a, b.c_mktsegment AS segment_b, p_partkey,
       count(DISTINCT a.o_orderkey) AS orders_a, count(DISTINCT b.o_orderkey) AS orders_b, count(*) AS paths
FROM used_parts a JOIN used_parts b USING (p_partkey)
WHERE a.c_mktsegment < b.c_mktsegment
GROUP BY ALL
