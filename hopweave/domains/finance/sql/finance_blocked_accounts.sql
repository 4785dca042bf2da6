SELECT a.id AS account_id, a.doc ->> 'accountType' AS account_type,
       (SELECT count(*) FROM finance_edges t WHERE t.label = 'AccountTransferAccount' AND t.src = a.id) AS sent,
       (SELECT count(*) FROM finance_edges t WHERE t.label = 'AccountTransferAccount' AND t.dst = a.id) AS received
FROM finance_records a
WHERE a.label = 'Account' AND a.is_blocked
