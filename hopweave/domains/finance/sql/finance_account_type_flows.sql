WITH sent AS (
    SELECT a.doc ->> 'accountType' AS account_type, a.id, t.amount::DECIMAL(18, 2) AS amount
    FROM finance_records t JOIN finance_records a ON a.label = 'Account' AND a.id = t.src
    WHERE t.label = 'AccountTransferAccount' AND t.create_time >= '2022-01-01' AND t.create_time < '2023-01-01'
)
SELECT account_type, count(DISTINCT id) AS active_accounts, count(*) AS tx_count,
       sum(amount)::DECIMAL(18, 2) AS total_amount,
       (sign(sum(amount)) * (((200 * abs(sum(amount)))::HUGEINT + count(amount)) // (2 * nullif(count(amount), 0)))
        * 0.01)::DECIMAL(18, 2) AS avg_amount,
       max(amount) AS max_amount
FROM sent
GROUP BY account_type
