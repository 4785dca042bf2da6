WITH RECURSIVE links (a, b) AS (
    SELECT format('Patient[{}]', patient_id), format('Tumor[{}]', patient_id) FROM patients WHERE pathology IS NOT NULL
    UNION ALL SELECT format('Patient[{}]', patient_id), format('BloodTest[{}_{}]', patient_id, test_no)
    FROM patient_blood_tests
    UNION ALL SELECT format('BloodTest[{}_{}]', patient_id, test_no), format('ReferenceRange[{}]', loinc_name)
    FROM oncology_blood_ranges
    UNION ALL SELECT format('Patient[{}]', patient_id), format('Metastasis[{}_met_1]', patient_id)
    FROM patient_metastases WHERE n = 1
    UNION ALL SELECT format('Metastasis[{}_met_{}]', patient_id, m.n),
                     format('Metastasis[{}_met_{}]', patient_id, later.n)
    FROM patient_metastases m JOIN patient_metastases later USING (patient_id) WHERE later.n = m.n + 1
), steps AS (
    SELECT unnest([a, b]) AS src, unnest([b, a]) AS dst, a || b AS id FROM links
), trails (element_id, used) AS (
    SELECT 'Patient[031]', []::VARCHAR[]
    UNION ALL
    SELECT dst, list_append(used, id) FROM trails JOIN steps ON src = element_id
    WHERE len(used) < 4 AND NOT list_contains(used, id)
)
SELECT element_id, split_part(element_id, '[', 1) AS label, min(len(used))::INTEGER AS min_hops, count(*) AS paths
FROM trails
WHERE len(used) > 0
GROUP BY element_id
