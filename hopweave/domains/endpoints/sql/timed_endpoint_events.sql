-- Each event with a time and a device, once.
SELECT DISTINCT *,
       event_class = 'resource_access' AND resource_id IS NOT NULL AND criticality IN ('critical', 'high')
           AS is_critical
FROM endpoint_events
WHERE event_time IS NOT NULL AND device_id IS NOT NULL
