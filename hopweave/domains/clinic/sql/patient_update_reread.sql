SELECT 'Patient[' || patient_id || ']' AS element_id, sex, smoking_status, age_at_initial_diagnosis AS age_before,
       CASE patient_id WHEN '031' THEN 99 ELSE age_at_initial_diagnosis END AS age_after,
       coalesce(len(admissions), 0)::INTEGER AS admissions
FROM patients
