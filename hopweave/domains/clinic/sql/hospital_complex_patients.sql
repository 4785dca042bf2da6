WITH counts AS (
    SELECT patient_id,
           coalesce(sum(list_count([d.icd_code FOR d IN stay.diagnoses])), 0)::BIGINT AS condition_count,
           coalesce(sum(list_count(stay.procedures)), 0)::BIGINT AS procedure_count,
           coalesce(sum(list_count(stay.drugs)), 0)::BIGINT AS drug_count,
           coalesce(sum(list_count(stay.measurements)), 0)::BIGINT AS measurement_count
    FROM (SELECT patient_id, unnest(admissions) AS stay FROM patients)
    GROUP BY patient_id
), entrants AS (
    SELECT 'complex_care' AS ranking, condition_count + procedure_count AS measure, * FROM counts
    WHERE condition_count >= 5 AND procedure_count >= 5
    UNION ALL
    SELECT 'multi_dimensional', measurement_count, * FROM counts
    WHERE condition_count >= 3 AND drug_count >= 10 AND measurement_count >= 100
)
SELECT ranking, patient_id,
       (row_number() OVER (PARTITION BY ranking ORDER BY measure DESC, patient_id))::INTEGER AS place,
       condition_count, procedure_count, drug_count, measurement_count
FROM entrants
QUALIFY place <= 20
