-- One row per diagnosis entry.
SELECT patient_id, stay.hadm_id, stay.admit_time, unnest(stay.diagnoses, recursive := true)
FROM (SELECT patient_id, unnest(admissions) AS stay FROM patients)
