SELECT patient_id, other.icd_code_full, other.long_title, count(DISTINCT other.diagnosis_id) AS entries,
       count(DISTINCT other.hadm_id) AS admissions, count(DISTINCT aphasia.diagnosis_id) AS aphasia_entries
FROM hospital_diagnosis_load aphasia JOIN hospital_diagnosis_load other USING (patient_id)
WHERE aphasia.long_title = 'Aphasia' AND coalesce(other.long_title, '') != 'Aphasia'
GROUP BY ALL
