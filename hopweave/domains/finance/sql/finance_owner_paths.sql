SELECT format('{}[{}]>{}[{}]>Account[{}]>{}[{}]>{}[{}]', o.label, o.id, owns.label, owns.id, owns.dst, pays.label,
              pays.id, CASE o.label WHEN 'Company' THEN 'Account' ELSE 'Loan' END, pays.dst) AS path,
       CASE o.label WHEN 'Company' THEN 'company_transfer' ELSE 'young_repayment' END AS pattern,
       o.id AS owner_id, pays.amount, pays.create_time
FROM finance_records o
JOIN finance_edges owns ON owns.label = o.label || 'OwnAccount' AND owns.src = o.id
JOIN finance_edges pays ON pays.src = owns.dst
WHERE (o.label = 'Company' AND pays.label = 'AccountTransferAccount')
   OR (o.label = 'Person' AND pays.label = 'AccountRepayLoan' AND TRY_CAST(o.doc ->> 'birthday' AS DATE) > '1998-01-01')
