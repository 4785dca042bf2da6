from tests.worked import day

# Service s depends on a, which has a circular dependency with b. Package b also depends on itself.
TABLES = {
    "packages": (
        """package_name string, kind string, dependencies array<string>, maintainers array<string>,
        severities array<int>, builds array<struct<build_id: bigint, status: string, start_time: timestamp>>,
        deployments array<struct<environment: string, status: string, deployed_time: timestamp>>""",
        [
            (
                "s",
                "service",
                ["a", "a", None, "unknown"],
                ["m"],
                [9],
                [(1, "failure", None)],
            ),
            ("a", "package", ["b", "s"], ["m", "m"], [5]),
            (
                "b",
                "package",
                ["a", "b"],
                ["m"],
                [6, 6, None, 2],
                [(2, "failure", day(2))],
                [("prod", "ok", day(2))],
            ),
            ("c", "package"),
        ],
    )
}

EXPECTED = {
    "service_dependency_paths": [
        (path, "s", path[-1], path.count(">"))
        for path in ("s>a", "s>a>b", "s>a>b>a", "s>a>b>b", "s>a>b>b>a")
    ],
    "service_vulnerability_exposure": [("s", "b", 6, 2, 2, "s>a>b")],
    "service_maintainer_exposure": [("s", "a", "m", 1, 1, 6), ("s", "b", "m", 2, 1, 5)],
    "package_dependents": [("a", 2, 2, 1, 1), ("b", 1, 2, 1, 2), ("c", 0, 0, 0, 0)],
    "package_dependency_cycles": [
        ("s", "s", 1, False),
        ("a", "a", 2, True),
        ("b", "a", 2, True),
        ("c", "c", 1, False),
    ],
    "package_shortest_cycles": [("a", "a", 2, 1), ("b", "a", 1, 2)],
    "package_build_waves": [("s", "s", 1), ("a", "a", 0), ("b", "a", 0), ("c", "c", 0)],
    "package_lineage_paths": [
        ("dependencies", "s>a", "s", "a", "package", 1),
        ("dependencies", "s>a>b", "s", "b", "package", 2),
        ("dependencies", "a>b", "a", "b", "package", 1),
        ("dependencies", "b>a", "b", "a", "package", 1),
        ("dependents", "a>s", "a", "s", "service", 1),
        ("dependents", "b>a>s", "b", "s", "service", 2),
        ("dependents", "a>b", "a", "b", "package", 1),
        ("dependents", "b>a", "b", "a", "package", 1),
    ],
    "build_failure_lineage": [("s", "b", 2, day(2), 2, 1)],
    "package_release_history": [
        ("s", 1, "build", None, "failure", 1, None, None),
        ("b", 1, "build", day(2), "failure", 2, None, None),
        ("b", 2, "deployment", day(2), "ok", None, "prod", "failure"),
    ],
}
