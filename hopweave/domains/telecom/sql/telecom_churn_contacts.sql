WITH sides AS (
    SELECT source_number AS own, target_number AS other, true AS made FROM telecom_calls
    UNION ALL SELECT target_number, source_number, false FROM telecom_calls
)
SELECT stayer.customer_id, count(*) FILTER (made) AS outgoing, count(*) FILTER (NOT made) AS incoming,
       count(*) AS churned_calls
FROM sides
JOIN csv_telecom_customers stayer ON stayer.phone_number = own AND stayer.churned = 0
JOIN csv_telecom_customers leaver ON leaver.phone_number = other AND leaver.churned = 1
GROUP BY ALL
