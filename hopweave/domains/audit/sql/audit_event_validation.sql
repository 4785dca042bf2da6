SELECT file_id, record_no,
       concat_ws(',',
           CASE WHEN event_id = '' THEN 'event_id' END, CASE WHEN event_time IS NULL THEN 'event_time' END,
           CASE WHEN event_source = '' THEN 'event_source' END, CASE WHEN event_name = '' THEN 'event_name' END,
           CASE WHEN identity_id = '' THEN 'identity_id' END, CASE WHEN account_id = '' THEN 'account_id' END) AS failed
FROM audit_records
WHERE failed != ''
UNION ALL
SELECT file_id, 0, 'file' FROM audit_logs WHERE records IS NULL
