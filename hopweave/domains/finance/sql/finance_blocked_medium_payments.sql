SELECT owns.id AS ownership_id, transfer.id AS transfer_id, sign_in.id AS sign_in_id, owns.src AS person_id,
       transfer.dst AS payee_id, medium.id AS medium_id, transfer.amount
FROM finance_edges owns
JOIN finance_edges transfer ON transfer.label = 'AccountTransferAccount' AND transfer.src = owns.dst
JOIN finance_edges sign_in ON sign_in.label = 'MediumSignInAccount' AND sign_in.dst = transfer.dst
JOIN finance_records medium ON medium.label = 'Medium' AND medium.id = sign_in.src
WHERE owns.label = 'PersonOwnAccount' AND medium.is_blocked
