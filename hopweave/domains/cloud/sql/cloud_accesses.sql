-- The logged accesses of known users to known gateways.
SELECT * FROM csv_cloud_UserInternetGatewayAccessLog
SEMI JOIN csv_cloud_Users USING (user_id)
SEMI JOIN csv_cloud_InternetGateways USING (internet_gateway_id)
