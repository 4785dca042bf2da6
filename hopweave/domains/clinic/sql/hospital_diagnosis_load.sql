SELECT patient_id, hadm_id || '_' || seq_num AS diagnosis_id, hadm_id, admit_time,
       icd_code || '_' || icd_version AS icd_code_full, long_title
FROM patient_diagnoses JOIN csv_clinic_d_icd_diagnoses USING (icd_code, icd_version)
