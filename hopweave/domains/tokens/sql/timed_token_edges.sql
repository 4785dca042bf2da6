-- Each transfer with both addresses and a time, once.
SELECT DISTINCT transaction_hash || ':' || log_index AS transfer_id, from_address, to_address, token_address, amount,
       block_timestamp AS sent_at
FROM token_transfers
WHERE from_address IS NOT NULL AND to_address IS NOT NULL AND block_timestamp IS NOT NULL
