SELECT region, count(*) AS gateways, sum(accesses)::BIGINT AS access_count, max(accesses) AS max_gateway_count
FROM (
    SELECT internet_gateway_id, region, count(log_id) AS accesses
    FROM csv_cloud_InternetGateways LEFT JOIN cloud_accesses USING (internet_gateway_id)
    GROUP BY ALL
)
GROUP BY region
