WITH found (patient_id, kind, n, series, locations, days) AS (
    SELECT patient_id, 'metastasis', n, '_met_', locations, days FROM patient_metastases
    UNION ALL SELECT patient_id, 'progression', 1, '_prog_', NULL, days_to_progress_1 FROM patients
    WHERE days_to_progress_1 IS NOT NULL
    UNION ALL SELECT patient_id, 'progression', 2, '_prog_', NULL, days_to_progress_2 FROM patients
    WHERE days_to_progress_2 IS NOT NULL
    UNION ALL SELECT patient_id, 'first_metastasis', 1, '_met_', NULL, NULL FROM patients
    WHERE metastasis_1_locations IS NOT NULL
    UNION ALL SELECT patient_id, 'first_progression', 1, '_prog_', NULL, NULL FROM patients WHERE progress_1 = 'yes'
    UNION ALL SELECT patient_id, 'recurrence', 1, NULL, NULL, days_to_recurrence FROM patients WHERE recurrence = 'yes'
    UNION ALL SELECT patient_id, 'adjuvant', 1, NULL, NULL, NULL FROM patients
    WHERE adjuvant_radiotherapy = 'yes' OR adjuvant_systemic_therapy = 'yes' OR adjuvant_radiochemotherapy = 'yes'
)
SELECT patient_id, kind, n AS event_order, concat(patient_id, series || n) AS event_id, locations,
       TRY_CAST(round(days) AS INTEGER) AS days,
       CASE WHEN n > 1 THEN patient_id || series || (n - 1) END AS prev_event_id
FROM found
