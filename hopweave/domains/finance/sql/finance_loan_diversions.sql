WITH RECURSIVE walks (accounts, arrived_at) AS (
    SELECT [dst], NULL::TIMESTAMPTZ FROM finance_edges WHERE label = 'LoanDepositAccount'
    UNION ALL
    SELECT list_append(accounts, dst), create_time
    FROM walks JOIN finance_edges ON src = accounts[-1]
    WHERE label = 'AccountTransferAccount' AND create_time IS NOT NULL
      AND len(accounts) < 5 AND NOT list_contains(accounts, dst) AND (arrived_at IS NULL OR create_time > arrived_at)
)
SELECT array_to_string(accounts, '>') AS path, accounts[1] AS funded_account_id, accounts[-1] AS blocked_account_id,
       (len(accounts) - 1)::INTEGER AS hops, min(arrived_at) AS arrived_at
FROM walks
WHERE len(accounts) > 1 AND accounts[-1] IN (SELECT id FROM finance_records WHERE label = 'Account' AND is_blocked)
GROUP BY accounts
