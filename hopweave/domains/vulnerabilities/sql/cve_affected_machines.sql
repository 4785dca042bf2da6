SELECT cve_id, vm_instance_id, subnet_id, availability_zone, count(*) AS findings,
       max(last_observed_at) AS last_observed_at
FROM located_findings
GROUP BY cve_id, vm_instance_id, subnet_id, availability_zone
