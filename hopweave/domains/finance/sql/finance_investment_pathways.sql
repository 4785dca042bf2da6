WITH investors AS (
    SELECT p.id AS person_id, p.doc ->> 'personName' AS person_name, count(*) AS paths,
           sum(coalesce(deposit.amount, 0)) AS total_amount,
           sum(coalesce(invests.ratio * deposit.amount, 0)) AS weighted_amount
    FROM finance_records p
    JOIN finance_edges invests ON invests.label = 'PersonInvestCompany' AND invests.src = p.id
    JOIN finance_edges owns ON owns.label = 'CompanyOwnAccount' AND owns.src = invests.dst
    JOIN finance_edges deposit ON deposit.label = 'LoanDepositAccount' AND deposit.dst = owns.dst
    WHERE p.label = 'Person'
    GROUP BY ALL
)
SELECT person_id, (row_number() OVER (ORDER BY weighted_amount DESC, person_id))::INTEGER AS place, person_name, paths,
       total_amount, weighted_amount, (sum(paths) OVER ())::BIGINT AS all_paths
FROM investors
QUALIFY place <= 10
