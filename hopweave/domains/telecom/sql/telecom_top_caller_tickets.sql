WITH busiest AS (
    SELECT phone_number, count(call_id) AS call_count
    FROM (SELECT DISTINCT phone_number FROM csv_telecom_customers WHERE phone_number IS NOT NULL)
    LEFT JOIN telecom_calls ON source_number = phone_number
    GROUP BY phone_number
    QUALIFY row_number() OVER (ORDER BY call_count DESC, phone_number) <= count(*) OVER () // 20
)
SELECT ticket_id, customer_id, phone_number, call_count, issue_type
FROM busiest JOIN csv_telecom_customers USING (phone_number) JOIN csv_telecom_customer_support USING (customer_id)
