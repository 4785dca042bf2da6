-- One row per blood test.
SELECT patient_id, sex, generate_subscripts(blood_tests, 1)::INTEGER AS test_no, unnest(blood_tests, recursive := true)
FROM patients
