TABLES = {
    "region": ("r_regionkey int, r_name string", [(0, "east")]),
    "nation": ("n_nationkey int, n_name string, n_regionkey int", [(5, "land", 0)]),
    "supplier": (
        "s_suppkey bigint, s_name string, s_nationkey int",
        [(1, "s1", 5), (2, "s2", 5), (3, "s3")],
    ),
    "part": (
        "p_partkey bigint, p_name string",
        [(10, "nut"), (20, "bolt"), (30, "unused")],
    ),
    "customer": (
        "c_custkey bigint, c_nationkey int, c_mktsegment string",
        [(7, 5, "cars"), (8, None, "boats")],
    ),
    "orders": ("o_orderkey bigint, o_custkey bigint", [(100, 7), (200, 8), (300, 99)]),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_quantity double",
        [
            (100, 10, 1, 2),
            (100, 10, 1, 2),
            (200, 10, 2, float("nan")),
            (300, 20, 1, 4),
            (100, 99, 3, 1),
        ],
    ),
}

EXPECTED = {
    "supply_failure_impact": [(1, 2, 3, 2, 2), (2, 1, 2, 2, 2), (3, 0, 0, 0, 0)],
    "supply_single_source_parts": [("east", 20, 1, 1)],
    "supply_shared_parts": [("boats", "cars", 10, 1, 1, 1)],
    "supply_part_rankings": [
        *[
            (ranking, 1, 10, "nut", 4.0, 2)
            for ranking in ("best", "worst", "bottleneck")
        ],
        *[
            (ranking, 2, 20, "bolt", 4.0, 1)
            for ranking in ("best", "worst", "bottleneck")
        ],
        ("bottleneck", 3, 30, "unused", 0.0, 0),
    ],
    "supply_part_lineage": [
        ("Part[10]>Order[100]", 10, "order", 1),
        ("Part[10]>Order[200]", 10, "order", 1),
        ("Part[20]>Order[300]", 20, "order", 1),
        ("Part[10]>Order[100]>Customer[7]>Nation[5]", 10, "demand", 3),
        ("Part[10]>Supplier[1]>Nation[5]>Region[0]", 10, "supply", 3),
        ("Part[10]>Supplier[2]>Nation[5]>Region[0]", 10, "supply", 3),
        ("Part[20]>Supplier[1]>Nation[5]>Region[0]", 20, "supply", 3),
    ],
    "supply_customer_origins": [(7, "land", 1, 1), (8, "land", 1, 1)],
    "supply_bill_of_materials": [
        (100, "nut", "s1", "Order[100]>Part[10]>Supplier[1]"),
        (200, "nut", "s2", "Order[200]>Part[10]>Supplier[2]"),
        (300, "bolt", "s1", "Order[300]>Part[20]>Supplier[1]"),
    ],
}
