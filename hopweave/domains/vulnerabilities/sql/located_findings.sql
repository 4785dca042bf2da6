-- The findings of published CVEs on known machines.
SELECT finding_id, subnet_id, vm_instance_id, availability_zone, severity, cve AS cve_id, last_observed_at
FROM csv_cloud_Findings JOIN machine_subnets USING (vm_instance_id)
WHERE cve IN (SELECT c.cve_id FROM cve_feed_load c)
