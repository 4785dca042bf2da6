SELECT availability_zone, count(DISTINCT vm_instance_id) AS critical_count
FROM located_findings
WHERE severity = 'CRITICAL'
GROUP BY ALL
