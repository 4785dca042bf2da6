SELECT format('Person[{}]>PersonInvestCompany[{}]>Company[{}]>CompanyOwnAccount[{}]>Account[{}]',
              stake.src, stake.id, stake.dst, owns.id, owns.dst) AS ownership_path,
       format('Loan[{}]>LoanDepositAccount[{}]>Account[{}]', deposit.src, deposit.id, deposit.dst) AS funding_path,
       {'personId': p.id, 'createTime': p.create_time, 'personName': p.doc ->> 'personName', 'isBlocked': p.is_blocked,
        'gender': p.doc ->> 'gender', 'birthday': TRY_CAST(p.doc ->> 'birthday' AS DATE),
        'country': p.doc ->> 'country', 'city': p.doc ->> 'city'} AS investor,
       {'loanId': l.id, 'createTime': l.create_time, 'loanAmount': TRY_CAST(l.doc ->> 'loanAmount' AS DOUBLE),
        'balance': TRY_CAST(l.doc ->> 'balance' AS DOUBLE), 'loanUsage': l.doc ->> 'loanUsage',
        'interestRate': TRY_CAST(l.doc ->> 'interestRate' AS DOUBLE)} AS loan,
       stake.ratio, deposit.amount
FROM finance_edges stake
JOIN finance_edges owns ON owns.label = 'CompanyOwnAccount' AND owns.src = stake.dst
JOIN finance_edges deposit ON deposit.label = 'LoanDepositAccount' AND deposit.dst = owns.dst
JOIN finance_records p ON p.label = 'Person' AND p.id = stake.src
JOIN finance_records l ON l.label = 'Loan' AND l.id = deposit.src
WHERE stake.label = 'PersonInvestCompany'
