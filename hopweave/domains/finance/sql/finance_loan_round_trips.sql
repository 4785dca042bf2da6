SELECT deposit.id AS deposit_id, transfer.id AS transfer_id, repayment.id AS repayment_id, deposit.src AS loan_id,
       transfer.src AS borrower_id, transfer.dst AS payer_id, repayment.amount AS repaid
FROM finance_edges deposit
JOIN finance_edges transfer ON transfer.label = 'AccountTransferAccount' AND transfer.src = deposit.dst
JOIN finance_edges repayment ON repayment.label = 'AccountRepayLoan' AND repayment.src = transfer.dst
WHERE deposit.label = 'LoanDepositAccount' AND repayment.dst = deposit.src AND transfer.src != transfer.dst
