SELECT subnet_id, cve_id,
       (row_number() OVER (ORDER BY count(DISTINCT vm_instance_id) DESC, subnet_id, cve_id))::INTEGER AS place,
       count(DISTINCT vm_instance_id) AS affected_instances
FROM located_findings
WHERE last_observed_at > '2025-03-01' AND subnet_id IS NOT NULL
GROUP BY subnet_id, cve_id
QUALIFY place <= 1000
