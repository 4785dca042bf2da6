"""Cloud audit logs: accounts, identities, sessions, events and the resources they access.

Input: `audit_files` has one row per delivered file, with `file_id` (delivery order), `file_name` and `body`, a JSON
object containing a `Records` array.
"""
