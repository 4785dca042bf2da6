SELECT label AS edge_label, from_id, to_id, count(*) AS edges FROM cloud_edge_rows WHERE is_edge GROUP BY ALL
