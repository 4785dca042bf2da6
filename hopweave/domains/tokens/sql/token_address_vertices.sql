WITH ends AS (
    SELECT from_address AS address, to_address AS other, true AS sent FROM token_edges
    UNION ALL SELECT to_address, from_address, false FROM token_edges
)
SELECT address, 'Address[' || address || ']' AS element_id,
       address IN (SELECT token_address FROM token_transfers) AS is_token,
       count(*) FILTER (sent) AS out_degree, count(*) FILTER (NOT sent) AS in_degree,
       count(DISTINCT other) FILTER (other != address) AS neighbours
FROM (SELECT DISTINCT unnest([token_address, from_address, to_address]) AS address FROM token_transfers)
LEFT JOIN ends USING (address)
WHERE address IS NOT NULL
GROUP BY address
