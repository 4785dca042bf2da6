SELECT p.event_id, resource_name, p.account_id, p.session_id, resource_type, event_name,
       coalesce(source_ip, '') AS source_ip, event_time,
       [format('Account[{}]', p.account_id), 'HasIdentity', format('Identity[{}]', p.identity_id), 'HasSession',
        format('Session[{}]', p.session_id), 'RecordsEvent', format('Event[{}]', p.event_id), 'OperatesOn',
        format('Resource[{}]', resource_name)] AS path
FROM audit_resource_paths p
JOIN audit_sessions s ON s.session_id = p.session_id
JOIN audit_events e ON e.event_id = p.event_id
WHERE NOT s.mfa_authenticated
