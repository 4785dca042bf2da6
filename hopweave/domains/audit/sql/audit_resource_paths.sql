SELECT DISTINCT e.event_id, resource_name, s.account_id, s.identity_id, session_id, resource_type,
       format('Account[{}]>Identity[{}]>Session[{}]>Event[{}]>Resource[{}]',
              s.account_id, s.identity_id, session_id, e.event_id, resource_name) AS path
FROM audit_events e JOIN audit_sessions s USING (session_id) JOIN audit_event_resources USING (file_id, record_no)
WHERE s.account_id != ''
