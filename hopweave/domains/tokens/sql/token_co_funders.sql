WITH controller (address) AS (VALUES ('0xc0de0001c0de0001c0de0001c0de0001c0de0001'))
SELECT from_address AS address, count(DISTINCT to_address) AS wallets, count(*) AS transfers
FROM token_edges
WHERE to_address IN (SELECT to_address FROM token_edges JOIN controller ON address = from_address)
  AND from_address != to_address AND from_address NOT IN (SELECT address FROM controller)
GROUP BY from_address
