"""Fund flow analysis for blockchain token transfers.

Input: `token_transfers` has one row per transfer, keyed by `transaction_hash` and `log_index`, with
`token_address`, `from_address`, `to_address`, `amount` and block metadata. Rows with the same key are duplicates.
"""
