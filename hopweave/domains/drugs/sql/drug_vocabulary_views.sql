WITH mappings AS (
    SELECT 'umls' AS vocabulary, xref AS code, doid FROM csv_drug_doid_xref WHERE starts_with(source, 'UMLS_CUI')
    UNION ALL
    SELECT 'snomed', TRY_CAST(xref AS BIGINT)::VARCHAR, doid FROM csv_drug_doid_xref
    WHERE starts_with(source, 'SNOMED') AND regexp_full_match(xref, ' *[+-]?\d+ *')
), diseases (view_name, code, detail) AS (
    SELECT vocabulary || '_to_doid', code, doid FROM mappings
    UNION SELECT vocabulary, code, NULL FROM mappings
    UNION SELECT 'umls', umls_cui, NULL FROM csv_drug_omop_relationship
    UNION SELECT 'snomed', snomed_id::VARCHAR, NULL FROM csv_drug_omop_relationship
)
SELECT * FROM diseases WHERE code IS NOT NULL
UNION
SELECT 'adverse_event', term_code::VARCHAR, term_name
FROM (FROM csv_drug_adverse_all UNION FROM csv_drug_adverse_female UNION FROM csv_drug_adverse_male
      UNION FROM csv_drug_adverse_ger UNION FROM csv_drug_adverse_ped)
