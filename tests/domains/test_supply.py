"""Tests for supplier failure impact, covering edge-case rows and the number of line item scans."""

import pytest

from hopweave.domains.supply.network import compute_failure_impact, build_supply_graph
from tests.helpers import rows, rows_read

LINEITEM_SCHEMA = "l_orderkey bigint, l_partkey bigint, l_suppkey bigint"


@pytest.fixture
def impact(frame):
    def compute_impact(line_items, suppliers, parts, orders, customers) -> list[tuple]:
        tables = {
            "supplier": frame("s_suppkey bigint", zip(suppliers)),
            "part": frame("p_partkey bigint", zip(parts)),
            "orders": frame("o_orderkey bigint, o_custkey bigint", orders),
            "customer": frame("c_custkey bigint", zip(customers)),
        }
        return rows(compute_failure_impact(build_supply_graph(tables.get, line_items)))

    return compute_impact


def test_failure_impact_with_null_unmatched_and_duplicate_keys(frame, impact):
    # Order 1 is duplicated, order 2 has two customers, and orders 3 and 4 have no matching customer.
    # Foreign key 9 has no match in any table.
    orders = [(1, 1), (1, 1), (2, 1), (2, 2), (3, None), (4, 9), (None, 1)]
    line_items = [
        (1, 1, 1),
        (1, 1, 1),
        (2, 1, None),
        (3, 2, 1),
        (4, 2, 2),
        (9, 3, 1),
        (9, 3, 3),
        (None, 4, 3),
    ]
    line_items += [(1, None, 4), (1, 9, 4), (4, 1, 9)]
    actual = impact(
        frame(LINEITEM_SCHEMA, line_items),
        [1, 2, 2, 3, 4, None],
        [1, 1, 2, 3, 4, None],
        orders,
        [1, 2, 2, None],
    )
    assert actual == [
        (1, 3, 4, 2, 4),
        (2, 1, 2, 0, 0),
        (2, 1, 2, 0, 0),
        (3, 2, 0, 0, 0),
        (4, 0, 0, 0, 0),
    ]


def test_failure_impact_without_line_items(frame, impact):
    assert impact(frame(LINEITEM_SCHEMA), [1], [1], [(1, 1)], [1]) == [(1, 0, 0, 0, 0)]


def test_failure_impact_metrics_share_line_item_scans(spark, impact):
    num_rows = 5_000
    line_items = spark.range(num_rows).selectExpr(
        "id AS l_orderkey", "id % 100 AS l_partkey", "id div 100 AS l_suppkey"
    )
    with rows_read(spark) as get_rows_read:
        actual = impact(
            line_items,
            range(50),
            range(100),
            [(order, order % 7) for order in range(num_rows)],
            range(7),
        )
    assert sorted(actual) == [
        (supplier, 100, num_rows, 7, num_rows) for supplier in range(50)
    ]
    # Each of the two edge types scans the line items once, and its staged copy is read twice.
    assert num_rows <= get_rows_read() < 7 * num_rows
