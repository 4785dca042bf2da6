WITH RECURSIVE chains (deposit_id, loan_id, other_id, account_id, transfers) AS (
    SELECT id, src, dst, dst, []::BIGINT[] FROM finance_edges WHERE label = 'LoanDepositAccount' AND is_large
    UNION ALL
    SELECT deposit_id, loan_id, other_id, dst, list_append(transfers, id)
    FROM chains JOIN finance_edges ON src = account_id
    WHERE label = 'AccountTransferAccount' AND is_large AND len(transfers) < 3 AND NOT list_contains(transfers, id)
)
SELECT id AS ownership_id, deposit_id, array_to_string(transfers, '>') AS transfer_ids, src AS person_id, account_id,
       other_id, loan_id, len(transfers)::INTEGER AS hops
FROM chains JOIN finance_edges ON label = 'PersonOwnAccount' AND dst = account_id
WHERE hops > 0
