SELECT user_id, username, account_status, granted_at, internet_gateway_id, name AS gateway_name, region
FROM csv_cloud_UserInternetGatewayAccess
JOIN csv_cloud_Users USING (user_id)
JOIN csv_cloud_InternetGateways USING (internet_gateway_id)
WHERE access_level = 'admin'
