SELECT id AS report_id, struct_id, name AS drug_name, term_code, term_name, llr, llr_threshold,
       (row_number() OVER (PARTITION BY struct_id ORDER BY llr, id))::INTEGER AS signal_no
FROM csv_drug_adverse_all JOIN csv_drug_structures USING (struct_id)
WHERE term_code IS NOT NULL AND llr > llr_threshold
