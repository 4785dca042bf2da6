SELECT row_number() OVER (ORDER BY from_com_id NULLS FIRST, to_com_id NULLS FIRST) AS edge_id, from_com_id, to_com_id,
       count(*) AS invocate_times
FROM invocations
GROUP BY from_com_id, to_com_id
