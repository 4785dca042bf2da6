SELECT struct_id, name AS drug_name,
       EXISTS (SELECT 1 FROM csv_drug_approval a WHERE a.struct_id = drug.struct_id AND agency = 'FDA') AS approved,
       coalesce(formulations > 0, false) AS marketed
FROM csv_drug_structures drug
