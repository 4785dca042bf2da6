-- The record labels; an edge label's name holds its two vertex labels.
SELECT label, source_field, target_field,
       regexp_extract(label, '^[A-Z][a-z]+') AS source_label, regexp_extract(label, '[A-Z][a-z]+$') AS target_label
FROM (VALUES
    ('Person', NULL, NULL), ('Company', NULL, NULL), ('Account', NULL, NULL), ('Loan', NULL, NULL),
    ('Medium', NULL, NULL),
    ('AccountTransferAccount', 'fromId', 'toId'), ('AccountWithdrawAccount', 'fromId', 'toId'),
    ('AccountRepayLoan', 'accountId', 'loanId'), ('LoanDepositAccount', 'loanId', 'accountId'),
    ('MediumSignInAccount', 'mediumId', 'accountId'),
    ('PersonOwnAccount', 'personId', 'accountId'), ('CompanyOwnAccount', 'companyId', 'accountId'),
    ('PersonApplyLoan', 'personId', 'loanId'), ('CompanyApplyLoan', 'companyId', 'loanId'),
    ('PersonGuaranteePerson', 'fromId', 'toId'), ('CompanyGuaranteeCompany', 'fromId', 'toId'),
    ('PersonInvestCompany', 'investorId', 'companyId'), ('CompanyInvestCompany', 'investorId', 'companyId')
) AS kinds (label, source_field, target_field)
