STABLE, COLLECTOR, CONTROLLER = (
    f"0x{hex_chunk * 5}" for hex_chunk in ("57ab1e00", "c011ec70", "c0de0001")
)

# Address a sends two transfers to the collector and receives one back; one row is a duplicate.
TABLES = {
    "token_transfers": (
        """transaction_hash string, log_index bigint, token_address string, from_address string, to_address string,
        amount double, block_date string, block_timestamp timestamp, block_number bigint, block_hash string""",
        [
            ("t", 1, STABLE, "a", COLLECTOR, 1),
            ("t", 1, STABLE, "a", COLLECTOR, 1),
            ("t", 2, STABLE, "a", COLLECTOR),
            ("t", 3, STABLE, COLLECTOR, "a", 3),
            ("t", 4, "other", CONTROLLER, "a", 4),
            ("t", 5, STABLE, None, "b", 5),
        ],
    )
}

EXPECTED = {
    "token_collection_feeders": [("a", 1, 4), (COLLECTOR, 2, 2)],
    "token_controller_funding": [(COLLECTOR, 2, 0), ("a", 0, 2)],
    "token_co_funders": [(COLLECTOR, 1, 1)],
    "token_outflow_paths": [
        ("t:3", f"{COLLECTOR}>a", 1, "a", 3.0),
        ("t:3>t:1", f"{COLLECTOR}>a>{COLLECTOR}", 2, COLLECTOR, 1.0),
        ("t:3>t:2", f"{COLLECTOR}>a>{COLLECTOR}", 2, COLLECTOR, None),
    ],
    "token_address_vertices": [
        (address, f"Address[{address}]", *properties)
        for address, *properties in [
            (STABLE, True, 0, 0, 0),
            ("other", True, 0, 0, 0),
            ("a", False, 2, 2, 2),
            ("b", False, 0, 0, 0),
            (COLLECTOR, False, 1, 2, 1),
            (CONTROLLER, False, 1, 0, 1),
        ]
    ],
}
