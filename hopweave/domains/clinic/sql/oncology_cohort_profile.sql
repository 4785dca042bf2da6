SELECT patient_id, round(age_at_initial_diagnosis)::INTEGER AS age, sex,
       pathology.primary_tumor_site, pathology.pt_stage,
       TRY_CAST(replace(pathology.closest_resection_margin_in_cm, '<', '') AS DECIMAL(18, 9))::DOUBLE AS margin_cm,
       coalesce(pathology.closest_resection_margin_in_cm LIKE '%<%', false) AS margin_censored
FROM patients
WHERE age_at_initial_diagnosis BETWEEN 50 AND 70 AND adjuvant_radiochemotherapy = 'yes'
