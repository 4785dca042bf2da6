SELECT user_id, component_id, component_size,
       count(*) FILTER (fraud_money_transfer = 1) OVER (PARTITION BY component_id) AS confirmed_users
FROM pay_user_components JOIN pay_users USING (user_id)
QUALIFY confirmed_users > 0 AND coalesce(fraud_money_transfer, 0) != 1
