WITH RECURSIVE walks (person_id, accounts, arrived_at) AS (
    SELECT src, [dst], NULL::TIMESTAMPTZ FROM finance_edges WHERE label = 'PersonOwnAccount'
    UNION ALL
    SELECT person_id, list_append(accounts, dst), create_time
    FROM walks JOIN finance_edges ON src = accounts[-1]
    WHERE label = 'AccountTransferAccount' AND create_time >= '2022-01-01' AND create_time < '2024-01-01'
      AND len(accounts) < 4 AND NOT list_contains(accounts, dst) AND (arrived_at IS NULL OR create_time > arrived_at)
)
SELECT person_id, array_to_string(accounts, '>') AS path, (len(accounts) - 1)::INTEGER AS hops,
       accounts[-1] AS end_account_id, min(arrived_at) AS arrived_at
FROM walks
WHERE len(accounts) > 1
GROUP BY person_id, accounts
