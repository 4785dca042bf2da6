SELECT patient_id, icd_code, icd_version, count(*) AS occurrences,
       (row_number() OVER (ORDER BY count(*) DESC, patient_id, icd_code, icd_version))::INTEGER AS place
FROM patient_diagnoses
WHERE icd_code IS NOT NULL AND icd_version IS NOT NULL
GROUP BY patient_id, icd_code, icd_version
HAVING count(*) >= 5
QUALIFY place <= 50
