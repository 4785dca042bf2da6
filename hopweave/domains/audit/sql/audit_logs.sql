-- Every file with its list of records, which is null if the file is unreadable.
SELECT file_id, CASE WHEN json_type(doc, '$.Records') = 'ARRAY' THEN doc -> '$.Records[*]' END AS records
FROM (SELECT file_id, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM audit_files)
