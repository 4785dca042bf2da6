WITH borrowers AS (
    SELECT c.id AS company_id, c.doc ->> 'companyName' AS company_name, count(*) AS deposits,
           coalesce(sum(TRY_CAST(loan.doc ->> 'balance' AS DECIMAL(18, 2))), 0) AS balance
    FROM finance_records c
    JOIN finance_edges owns ON owns.label = 'CompanyOwnAccount' AND owns.src = c.id
    JOIN finance_edges deposit ON deposit.label = 'LoanDepositAccount' AND deposit.dst = owns.dst
    JOIN finance_records loan ON loan.label = 'Loan' AND loan.id = deposit.src
    WHERE c.label = 'Company'
    GROUP BY ALL
)
SELECT company_id, (row_number() OVER (ORDER BY balance DESC, company_id))::INTEGER AS place, company_name, deposits,
       balance
FROM borrowers
QUALIFY place <= 10
