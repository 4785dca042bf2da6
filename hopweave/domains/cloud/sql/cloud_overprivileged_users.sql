SELECT user_id,
       (row_number() OVER (ORDER BY count(DISTINCT resource_id) DESC, username NULLS LAST, user_id))::INTEGER AS place,
       username, account_status, count(DISTINCT resource_id) AS blast_radius,
       list_sort(list_distinct(list(resource_name)))[:5] AS sample_resources
FROM csv_cloud_Users JOIN csv_cloud_UserRoleAssumption USING (user_id) JOIN cloud_sensitive_reach USING (role_id)
GROUP BY user_id, username, account_status
QUALIFY place <= 10
