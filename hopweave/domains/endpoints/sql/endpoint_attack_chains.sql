SELECT a.event_id, device_id, a.resource_id, a.event_time AS access_time, count(*) AS chains,
       count(DISTINCT login.user_id) AS users, min(login.event_time) AS first_login,
       max(tool.event_time) AS last_tool_run
FROM timed_endpoint_events a
JOIN timed_endpoint_events tool USING (device_id)
JOIN timed_endpoint_events login USING (device_id)
WHERE a.is_critical AND login.event_time < tool.event_time AND tool.event_time < a.event_time
  AND tool.event_class = 'process' AND tool.process_name IN ('mimikatz.exe', 'ncat.exe', 'psexec.exe', 'impacket')
  AND login.event_class = 'authentication' AND login.user_id IS NOT NULL AND NOT login.is_admin
GROUP BY ALL
