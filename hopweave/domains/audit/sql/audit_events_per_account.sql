SELECT s.account_id, count(*) AS event_count
FROM audit_events JOIN audit_sessions s USING (session_id)
WHERE s.account_id != '' AND event_time >= '2017-02-01' AND event_time < '2017-03-01'
GROUP BY ALL
