TABLES = {
    "pay_users": (
        """user_id bigint, guid string, fraud_money_transfer int,
        cards array<struct<card_id: bigint, card_date: string>>, first_chargeback_date string""",
        [
            (1, "a", 1, [(7, None)]),
            (2, "b", None, [(7, None), (7, None)]),
            (3, "c", 2, [(None, None)]),
            (4, "d", 1),
        ],
    ),
    "pay_transfers": (
        "transfer_id bigint, from_user_id bigint, to_user_id bigint",
        [
            (1, 1, 2),
            (1, 1, 2),
            (2, 1, 2),
            (3, 2, 3),
            (4, 1, 1),
            (5, 1, 9),
            (6, 9, 3),
            (7, 9, 1),
            (8, None, 1),
        ],
    ),
}

EXPECTED = {
    "pay_shared_card_transfers": [(1, 1, 1, 1), (1, 2, 2, 1)],
    "pay_user_components": [(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 1)],
    "pay_fraud_suspects": [(2, 1, 2, 1)],
    "pay_fraud_neighbourhood": [
        *[(1, shape, 1, 1, "a", True) for shape in ("self", "out", "in", "out_out")],
        (1, "out", 2, 2, "b", False),
        (1, "out_out", 2, 2, "b", False),
        (1, "out_out", 3, 2, "c", False),
        (4, "self", 4, 1, "d", True),
    ],
}
