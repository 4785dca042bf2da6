SELECT flow.event_id, flow.device_id AS attacker, flow.dst_device_id AS victim, flow.event_time AS flow_time,
       count(*) AS later_accesses, min(a.event_time) AS first_access_time,
       first(a.resource_id ORDER BY a.event_time, a.event_id) AS first_resource_id
FROM timed_endpoint_events flow JOIN timed_endpoint_events a ON a.device_id = flow.dst_device_id
WHERE flow.event_class = 'network_flow' AND flow.device_id != flow.dst_device_id
  AND a.is_critical AND a.event_time > flow.event_time
GROUP BY ALL
