SELECT *, gateway_rules * gateway_users AS chains
FROM (
    SELECT * EXCLUDE (security_group_id, role_id),
           (SELECT count(DISTINCT ingress_rule_id)
            FROM csv_cloud_IngressRules r
            JOIN csv_cloud_SecurityGroups USING (security_group_id)
            JOIN csv_cloud_IngressRuleInternetGateway USING (ingress_rule_id)
            JOIN csv_cloud_InternetGateways USING (internet_gateway_id)
            WHERE r.security_group_id = m.security_group_id) AS gateway_rules,
           (SELECT count(DISTINCT user_id)
            FROM csv_cloud_UserInternetGatewayAccess a JOIN csv_cloud_Users USING (user_id)
            WHERE a.internet_gateway_id = m.internet_gateway_id) AS gateway_users
    FROM cloud_exposed_machines m
)
