"""Tests for JDBC read partitioning. No database connection is made, and the URLs are placeholders."""

from datetime import date
from decimal import Decimal
from unittest.mock import Mock

import pytest

from hopweave.graph.declaration import TableName
from hopweave.sources import jdbc
from hopweave.sources.external import read_external
from tests.helpers import rows

OPTIONS = {"url": "jdbc:postgresql://db.invalid/crm", "dbtable": "public.people"}


def test_numeric_and_date_keys_use_range_partitioning():
    assert jdbc.bounds_options(OPTIONS, "id")["dbtable"] == (
        "(SELECT min(id) AS least_key, max(id) AS greatest_key FROM public.people) bounds"
    )
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": "3",
        "upperBound": str(2**63 - 1),
        "numPartitions": "4",
    }
    assert (
        jdbc.range_options(OPTIONS, "id", Decimal(3), Decimal(2**64), 4)
        == OPTIONS | partition_options
    )
    assert (
        jdbc.range_options(OPTIONS, "day", date(2024, 1, 2), date(2024, 3, 4), 4)[
            "upperBound"
        ]
        == "2024-03-04"
    )
    assert jdbc.range_options(OPTIONS, "id", "a", "z", 4) == jdbc.range_options(
        OPTIONS, "id", None, None, 4
    )


@pytest.mark.parametrize("connections", [1, 2, 7, 16])
@pytest.mark.parametrize(
    "key_hash",
    [jdbc.KEY_HASHES["mysql"], jdbc.KEY_HASHES["snowflake"], "xxhash64({key})"],
)
def test_every_row_matches_exactly_one_hash_predicate(spark, key_hash, connections):
    """Evaluate the predicates in Spark, covering signed and unsigned hashes, with and without null propagation."""
    keys_df = spark.range(4_000).selectExpr(
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN '' ELSE 'user-é-' || id END AS name"
    )
    predicates = jdbc.hash_predicates("name", key_hash, connections)
    match_count_sql = " + ".join(f"int({predicate})" for predicate in predicates)
    ((single_match_count, *partition_sizes),) = rows(
        keys_df,
        f"count_if({match_count_sql} = 1)",
        *[f"count_if({predicate})" for predicate in predicates],
    )
    assert (
        single_match_count == 4_000
        and len(partition_sizes) == connections
        and max(partition_sizes) < 1.3 * 4_000 / connections
    )


@pytest.mark.parametrize(("key_type", "hashed"), [("string", True), ("int", False)])
def test_key_type_determines_partitioning_strategy(frame, key_type, hashed):
    mock_spark = Mock()
    mock_spark.read.load.side_effect = [
        frame(f"id {key_type}"),
        frame("least int, greatest int", [(1, 9)]),
        None,
    ]
    catalog = {
        "type": "postgresql",
        "jdbc": {"jdbcUri": OPTIONS["url"], "username": "reader", "connections": 2},
    }
    read_external(mock_spark, catalog, TableName("crm", "public", "people", "id"))
    if hashed:
        partition_expr = "abs(mod(hashtext(CAST(id AS text)), 2))"
        predicates = [
            f"(id IS NULL OR {partition_expr} = 0)",
            f"(id IS NOT NULL AND {partition_expr} = 1)",
        ]
        properties = {"user": "reader", "fetchsize": "10000"}
        mock_spark.read.jdbc.assert_called_once_with(
            *OPTIONS.values(), predicates=predicates, properties=properties
        )
    else:
        assert (
            mock_spark.read.load.call_args.kwargs.items()
            >= {"upperBound": "9", "numPartitions": "2"}.items()
        )
