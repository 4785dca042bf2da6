SELECT m.vm_instance_id, subnet_id, count(DISTINCT f.vm_instance_id) AS risky_peers, count(*) AS peer_findings,
       count(DISTINCT cve_id) AS peer_cves
FROM machine_subnets m JOIN located_findings f USING (subnet_id)
WHERE f.vm_instance_id != m.vm_instance_id AND last_observed_at > '2025-05-01'
GROUP BY ALL
