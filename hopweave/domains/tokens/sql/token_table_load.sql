SELECT block_date, count(*) AS row_count, count(DISTINCT (transaction_hash, log_index)) AS transfers,
       count(DISTINCT transaction_hash) AS transactions, count(DISTINCT token_address) AS tokens,
       min(block_timestamp) AS first_time, max(block_timestamp) AS last_time,
       CASE block_date WHEN '2026-01-01' THEN 1 ELSE 2 END AS load_no
FROM token_transfers
GROUP BY block_date
