WITH RECURSIVE trails (wallet, used) AS (
    SELECT '0xc011ec70c011ec70c011ec70c011ec70c011ec70', []::VARCHAR[]
    UNION ALL
    SELECT from_address, list_append(used, id) FROM trails JOIN token_edges ON to_address = wallet
    WHERE is_stable AND len(used) < 3 AND NOT list_contains(used, id)
)
SELECT wallet, min(len(used))::INTEGER AS min_hops, count(*) AS paths FROM trails WHERE len(used) > 0 GROUP BY wallet
