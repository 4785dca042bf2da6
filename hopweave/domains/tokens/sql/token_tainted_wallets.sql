SELECT to_address AS wallet, min(sent_at) AS tainted_at, min(hops) AS min_hops, count(*) AS tainted_receipts
FROM tainted_transfers
WHERE to_address != '0xc0de0001c0de0001c0de0001c0de0001c0de0001'
GROUP BY to_address
