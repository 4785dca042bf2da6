WITH fields AS (
    SELECT label, unnest(list_distinct([lower(label) || 'Id', 'createTime', source_field, target_field] || CASE
        WHEN label = 'Person' THEN ['personName', 'isBlocked', 'gender', 'birthday', 'country', 'city']
        WHEN label = 'Company' THEN ['companyName', 'isBlocked', 'country', 'city', 'business', 'description', 'url']
        WHEN label = 'Account' THEN ['isBlocked', 'accountType', 'nickname', 'freqLoginType', 'accountLevel']
        WHEN label = 'Loan' THEN ['loanAmount', 'balance', 'loanUsage', 'interestRate']
        WHEN label = 'Medium' THEN ['mediumType', 'isBlocked', 'riskLevel']
        WHEN label LIKE '%Transfer%' THEN ['amount', 'orderNum', 'comment', 'payType', 'goodsType']
        WHEN label LIKE '%SignIn%' THEN ['location']
        WHEN label LIKE '%Own%' THEN []
        WHEN label LIKE '%Apply%' THEN ['org']
        WHEN label LIKE '%Guarantee%' THEN ['relation']
        WHEN label LIKE '%Invest%' THEN ['ratio']
        ELSE ['amount'] END)) AS field
    FROM finance_labels
), cells AS (
    SELECT label, field, id, CASE
        WHEN field = 'createTime' THEN create_time::VARCHAR
        WHEN field = 'isBlocked' THEN is_blocked::VARCHAR
        WHEN field = 'birthday' THEN TRY_CAST(doc ->> field AS DATE)::VARCHAR
        WHEN field LIKE '%Id' THEN TRY_CAST(doc ->> field AS BIGINT)::VARCHAR
        WHEN field IN ('amount', 'loanAmount', 'balance', 'interestRate', 'ratio')
            THEN TRY_CAST(doc ->> field AS DOUBLE)::VARCHAR
        ELSE doc ->> field END AS value
    FROM fields LEFT JOIN (SELECT * FROM finance_messages WHERE id IS NOT NULL) USING (label)
)
SELECT lower(label) AS table_name, field, count(id) AS table_rows, count(value) AS filled,
       count(DISTINCT value) AS distinct_values
FROM cells
GROUP BY ALL
