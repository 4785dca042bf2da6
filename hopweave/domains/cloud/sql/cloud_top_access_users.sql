SELECT u.user_id, (row_number() OVER (ORDER BY count(log_id) DESC, u.user_id))::INTEGER AS place, username,
       count(log_id) AS access_count
FROM csv_cloud_Users u
LEFT JOIN cloud_accesses a ON a.user_id = u.user_id AND access_time BETWEEN '2024-01-01' AND '2025-03-31 23:59:59'
GROUP BY u.user_id, username
QUALIFY place <= 10
