-- The calls between numbers that customers hold, each with an id.
SELECT row_number() OVER () AS call_id, source_number, target_number
FROM csv_telecom_customer_calls
WHERE source_number IN (SELECT phone_number FROM csv_telecom_customers)
  AND target_number IN (SELECT phone_number FROM csv_telecom_customers)
