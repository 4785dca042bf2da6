-- The first record of each event.
SELECT * FROM audit_records WHERE event_id != '' QUALIFY seen = min(seen) OVER (PARTITION BY event_id)
