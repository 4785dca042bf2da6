SELECT DISTINCT event_id, user_id, device_id, escalation_type, event_time
FROM endpoint_events
WHERE event_class = 'privilege_escalation' AND outcome = 'success' AND NOT is_admin
  AND user_id IS NOT NULL AND device_id IS NOT NULL
