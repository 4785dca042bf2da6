"""Threat intelligence: reports ('pulses'), their indicators, and the feeds that update them.

Input: `intel_files` has one row per download, with `file_id` (download order), `kind` (pulse, event, edit, ip_feed,
domain_feed, malware_event, detail or cve), `subject`, `fetched_at` and `body`.
"""
