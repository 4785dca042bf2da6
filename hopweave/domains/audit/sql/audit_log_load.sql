SELECT event_id, event_time, event_source, event_name, coalesce(source_ip, '') AS source_ip, user_agent,
       CASE json_type(request) WHEN 'OBJECT' THEN request::VARCHAR ELSE '{}' END AS request_params,
       CASE json_type(response) WHEN 'OBJECT' THEN response::VARCHAR ELSE '{}' END AS response_params,
       identity_id, session_id, account_id
FROM audit_records
