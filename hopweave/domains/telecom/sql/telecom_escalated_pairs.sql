WITH unhappy AS (
    SELECT * FROM csv_telecom_customers
    WHERE customer_id IN (SELECT customer_id FROM csv_telecom_customer_support WHERE escalated)
), made AS (
    SELECT * FROM unhappy JOIN telecom_calls ON source_number = phone_number
), contacts AS (
    SELECT a.customer_id AS one, b.customer_id AS another, target_number, NULL AS call_id
    FROM made a JOIN made b USING (target_number)
    UNION ALL
    SELECT a.customer_id, b.customer_id, NULL, call_id FROM made a JOIN unhappy b ON b.phone_number = target_number
)
SELECT least(one, another) AS customer_a, greatest(one, another) AS customer_b,
       count(DISTINCT target_number) AS common_numbers, count(DISTINCT call_id) AS direct_calls
FROM contacts
WHERE one != another
GROUP BY ALL
