from tests.worked import day

TABLES = {
    "endpoint_events": (
        """event_id string, event_class string, event_time timestamp, device_id string, user_id string,
        is_admin boolean, outcome string, process_name string, resource_id string, criticality string,
        dst_device_id string, escalation_type string""",
        [
            *[("login", "authentication", day(1), "pc", "ann", False)] * 2,
            ("admin", "authentication", day(1), "pc", "root", True),
            ("early", "process", day(1), "pc", None, None, None, "ncat.exe"),
            ("tool", "process", day(2), "pc", None, None, None, "ncat.exe"),
            (
                "tied",
                "resource_access",
                day(2),
                "pc",
                None,
                None,
                None,
                None,
                "vault",
                "high",
            ),
            (
                "read",
                "resource_access",
                day(3),
                "pc",
                None,
                None,
                None,
                None,
                "safe",
                "critical",
            ),
            (
                "flow",
                "network_flow",
                day(2),
                "laptop",
                None,
                None,
                None,
                None,
                None,
                None,
                "pc",
            ),
            (
                "loop",
                "network_flow",
                day(1),
                "pc",
                None,
                None,
                None,
                None,
                None,
                None,
                "pc",
            ),
            ("up", "privilege_escalation", None, "pc", "ann", False, "success"),
            ("unsure", "privilege_escalation", None, "pc", "ann", None, "success"),
        ],
    ),
    "invocations": (
        """invocation_id bigint, parent_id bigint, to_com_id bigint, history_id bigint, cpu_usage double,
        from_com_id bigint, req_time timestamp, res_time timestamp""",
        [
            (1, 3, 5, 1, 0.999, 4),
            (2, 1, 5, 1, 0.95, 4),
            (3, 2, 6, 2, float("nan"), 5),
            (4, 9, 6, 3, 0.9, 5),
        ],
    ),
}

EXPECTED = {
    "endpoint_attack_chains": [("read", "pc", "safe", day(3), 1, 1, day(1), day(2))],
    "endpoint_lateral_movement": [("flow", "laptop", "pc", day(2), 1, day(3), "safe")],
    "endpoint_privilege_escalations": [("up", "ann", "pc", None, None)],
    "call_graph_build": [(1, 4, 5, 2), (2, 5, 6, 2)],
    "call_high_load_components": [(1, 5, 0.999, 2, [1, 2])],
    "call_high_load_stacks": [(1, 2, 1, 1, 5, "1>2"), (1, 3, 1, 2, 6, "1>2>3")],
}
