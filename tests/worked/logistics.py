INFINITY = float("inf")

TABLES = {
    "logistics_locations": ("location_id bigint", [(1,), (2,), (3,)]),
    "logistics_distances": (
        "distance_id bigint, from_location_id bigint, to_location_id bigint, distance double",
        [
            (1, 1, 3, 5),
            (1, 1, 3, 5),
            (2, 1, 3),
            (3, 2, 3, 5),
            (4, 9, 3, 1),
            (5, 1, 2, INFINITY),
        ],
    ),
    "logistics_inventory": (
        "inventory_id bigint, product_id bigint, location_id bigint, quantity int",
        [
            (1, 7, 2, 4),
            (2, 7, 1, 6),
            (3, 7, 3, 2),
            (4, 7, 3, -3),
            (5, 8, 2),
            (6, 8, 1, 1),
            (7, None, 1, 0),
            (8, 7, 9),
        ],
    ),
    "logistics_customers": (
        "customer_id bigint, customer_name string, location_id bigint",
        [(1, "ann", 3), (2, "bo")],
    ),
}

EXPECTED = {
    "warehouse_customer_distances": [
        (1, 3, 1, 7, "ann", 2, 3, 5.0, 1),
        (2, 1, 1, 7, "ann", 1, 3, 5.0, 2),
        (2, 2, 1, 7, "ann", 1, 3, None, 3),
        (5, 3, 1, 8, "ann", 2, 3, 5.0, 1),
        (6, 1, 1, 8, "ann", 1, 3, 5.0, 2),
        (6, 2, 1, 8, "ann", 1, 3, None, 3),
    ],
    "warehouse_restock_sources": [
        (7, 3, -1, 2, 1, 5.0, 6),
        (8, 2, 0, 0, None, None, None),
    ],
}
