"""Calls between software components: load, latency and importance.

Input: `invocations` has one row per call, with `invocation_id`, caller and callee (`from_com_id`, `to_com_id`),
`req_time` and `res_time`, the parent call (`parent_id`), and the callee's load record (`history_id`,
`cpu_usage`).
"""
