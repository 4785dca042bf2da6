SELECT person_id, other_id, min_hops, count(*) AS deposits,
       sum(amount::VARCHAR::DECIMAL(38, 18))::DECIMAL(18, 2) AS deposit_amount
FROM (SELECT person_id, other_id, min(hops) AS min_hops FROM finance_transfer_loan_paths GROUP BY ALL)
JOIN finance_edges ON label = 'LoanDepositAccount' AND is_large AND dst = other_id
GROUP BY ALL
