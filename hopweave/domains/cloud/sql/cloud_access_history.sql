SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY access_time DESC, log_id) AS recency
FROM cloud_accesses
WHERE access_time > '2024-12-01'
