-- Each transfer with both addresses, once.
SELECT DISTINCT transaction_hash || ':' || log_index AS id, from_address, to_address, amount,
       token_address = '0x57ab1e0057ab1e0057ab1e0057ab1e0057ab1e00' AS is_stable
FROM token_transfers
WHERE from_address IS NOT NULL AND to_address IS NOT NULL
