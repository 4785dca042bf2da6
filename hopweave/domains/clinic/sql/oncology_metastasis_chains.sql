SELECT patient_id, n AS last_order, list(locations) OVER so_far AS locations,
       days - first_value(days) OVER so_far AS days_spanned
FROM patient_metastases
WINDOW so_far AS (PARTITION BY patient_id ORDER BY n)
QUALIFY n > 1 AND row_number() OVER so_far = n
