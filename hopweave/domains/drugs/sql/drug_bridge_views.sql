-- Edge ids only have to be unique, so they are left out.
SELECT 'drug_to_atc' AS view_name, struct_id::VARCHAR AS from_id, atc_code AS to_id, route AS detail
FROM csv_drug_struct2atc LEFT JOIN csv_drug_atc_ddd USING (atc_code)
UNION ALL
SELECT 'interaction', a.id::VARCHAR, b.id::VARCHAR, risk
FROM csv_drug_ddi JOIN csv_drug_drug_class a ON a.name = drug_class1 JOIN csv_drug_drug_class b ON b.name = drug_class2
UNION ALL
SELECT 'product_exclusivity', prod_id::VARCHAR, id::VARCHAR, NULL
FROM csv_drug_ob_product JOIN csv_drug_ob_exclusivity USING (appl_no, product_no)
UNION ALL
SELECT 'drug_product', struct_id::VARCHAR, prod_id::VARCHAR, strength FROM csv_drug_struct2obprod
