SELECT id AS activity_id, struct_id, drug_name, name AS target_name, act_value, approved, marketed
FROM csv_drug_activity JOIN drug_market_status USING (struct_id) JOIN csv_drug_drug_target USING (target_id)
WHERE moa = 1 AND organism = 'Homo sapiens'
