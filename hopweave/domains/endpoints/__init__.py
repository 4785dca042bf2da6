"""Endpoint security events: attack chain and lateral movement detection.

Input: `endpoint_events` has `event_id`, `event_class`, `event_time`, `device_id`, `user_id`, `is_admin` and
`outcome`, plus class-specific fields. Rows with the same ID are duplicates.
"""
