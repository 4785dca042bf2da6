-- The metastases that have both a place and a day.
SELECT * FROM (
    SELECT patient_id, unnest([1, 2, 3, 4]) AS n,
           unnest([metastasis_1_locations, metastasis_2_locations, metastasis_3_locations, metastasis_4_locations])
               AS locations,
           unnest([days_to_metastasis_1, days_to_metastasis_2, days_to_metastasis_3, days_to_metastasis_4]) AS days
    FROM patients
)
WHERE locations IS NOT NULL AND days IS NOT NULL
