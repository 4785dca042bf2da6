SELECT patient_id, test_no, loinc_name, reading,
       CASE sex WHEN 'male' THEN male_min WHEN 'female' THEN female_min END AS normal_min,
       CASE sex WHEN 'male' THEN male_max WHEN 'female' THEN female_max END AS normal_max,
       CASE WHEN reading IS NULL OR isnan(reading) OR (normal_min IS NULL AND normal_max IS NULL) THEN NULL
            WHEN reading < normal_min THEN 'low' WHEN reading > normal_max THEN 'high' ELSE 'normal' END AS verdict
FROM patient_blood_tests JOIN csv_clinic_reference_ranges USING (loinc_name)
