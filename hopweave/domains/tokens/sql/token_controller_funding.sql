WITH RECURSIVE trails (wallet, used) AS (
    SELECT '0xc0de0001c0de0001c0de0001c0de0001c0de0001', []::VARCHAR[]
    UNION ALL
    SELECT to_address, list_append(used, id) FROM trails JOIN token_edges ON from_address = wallet
    WHERE len(used) < 3 AND NOT list_contains(used, id)
)
SELECT wallet, count(*) FILTER (len(used) = 2) AS two_hop_paths, count(*) FILTER (len(used) = 3) AS three_hop_paths
FROM trails
WHERE len(used) >= 2
GROUP BY wallet
