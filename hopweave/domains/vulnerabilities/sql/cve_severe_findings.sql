SELECT * FROM located_findings
WHERE severity IN ('HIGH', 'CRITICAL') AND last_observed_at > '2025-03-01' AND subnet_id IS NOT NULL
