-- The downloads whose body is a JSON object.
SELECT * FROM (
    SELECT file_id, kind, subject, fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM intel_files
)
WHERE json_type(doc) = 'OBJECT'
