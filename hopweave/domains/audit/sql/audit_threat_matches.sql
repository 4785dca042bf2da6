SELECT account_id, source_ip, count(DISTINCT event_id) AS events, min(event_time) AS first_time,
       max(event_time) AS last_time, count(DISTINCT pulse_id) AS pulses
FROM audit_events JOIN pulse_entries ON indicator = source_ip
WHERE is_current AND type = 'IPv4' AND is_active
GROUP BY ALL
