SELECT a.struct_id, b.struct_id AS alternative_id, b.name AS alternative_name,
       count(DISTINCT class_a.atc_code) AS shared_classes, count(DISTINCT prod_id) AS free_products
FROM csv_drug_structures a
JOIN csv_drug_struct2atc class_a ON class_a.struct_id = a.struct_id
JOIN csv_drug_struct2atc class_b ON class_b.atc_code = class_a.atc_code
JOIN csv_drug_structures b ON b.struct_id = class_b.struct_id AND b.stem != a.stem
JOIN csv_drug_struct2obprod sold ON sold.struct_id = b.struct_id
JOIN csv_drug_ob_product USING (prod_id)
ANTI JOIN csv_drug_ob_exclusivity USING (appl_no, product_no)
GROUP BY ALL
