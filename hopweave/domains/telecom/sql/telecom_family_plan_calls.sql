WITH enrolled AS (
    SELECT DISTINCT family_plan_id, customer_id, phone_number
    FROM (SELECT family_plan_id, unnest(string_split(members, ',')) AS customer_id FROM csv_telecom_family_plans)
    JOIN csv_telecom_customers USING (customer_id)
), inside AS (
    SELECT caller.family_plan_id, caller.customer_id, call_id
    FROM telecom_calls
    JOIN enrolled caller ON caller.phone_number = source_number
    JOIN enrolled callee ON callee.phone_number = target_number AND callee.family_plan_id = caller.family_plan_id
    WHERE callee.customer_id != caller.customer_id
)
SELECT family_plan_id, count(DISTINCT customer_id) AS members, count(call_id) AS internal_calls,
       count(customer_id) FILTER (call_id IS NULL) AS silent_members, count(call_id) = 0 AS no_internal_calls
FROM csv_telecom_family_plans
LEFT JOIN enrolled USING (family_plan_id)
LEFT JOIN inside USING (family_plan_id, customer_id)
GROUP BY family_plan_id
