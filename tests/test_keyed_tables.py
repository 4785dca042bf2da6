from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import col, lit

from hopweave.sinks.catalog import create_scratch_namespace
from hopweave.sinks.keyed import KeyedTable
from tests.helpers import files_by_partition, sorted_null_safe, rows


@pytest.fixture
def table(spark):
    people = spark.range(200).selectExpr("id", "'old' AS note")
    keyed_table = KeyedTable.ensure(
        spark,
        f"{create_scratch_namespace(spark, 'test')}.people",
        people.schema,
        ["id"],
        parts=8,
    )
    keyed_table.upsert(people)
    return keyed_table


def test_update_rewrites_one_partition_without_deleting_files(spark, table):
    before = files_by_partition(spark, table.name)
    table.update(col("id") == 7, {"note": lit("new")})
    table.update(col("id") == -1, {"note": lit("absent")})
    after = files_by_partition(spark, table.name)
    assert (
        len(before) == 8
        and sum(before[partition] != after[partition] for partition in before) == 1
    )
    assert all(
        Path(unquote(urlparse(file).path)).exists()
        for files in before.values()
        for file in files
    )
    assert rows(spark.sql(f"SELECT id, note FROM {table.name}")) == sorted_null_safe(
        (key, "new" if key == 7 else "old") for key in range(200)
    )
    with pytest.raises(ValueError, match="key"):
        table.update(lit(True), {"ID": lit(1)})


def test_upsert_is_idempotent_and_aligns_input_to_table_schema(spark, frame, table):
    reopened = KeyedTable.ensure(
        spark, table.name, table.rows().schema, ["id"], parts=99
    )
    before = files_by_partition(spark, table.name)
    for _ in range(2):
        reopened.upsert(
            frame(
                "note string, id int",
                [("changed", 3), ("added", 500), ("keyless", None)],
            )
        )
    assert rows(table.rows().where("note != 'old'")) == [
        (3, "changed"),
        (500, "added"),
        (None, "keyless"),
    ]
    assert (
        table.rows().count() == 202
        and len(before.items() & files_by_partition(spark, table.name).items()) >= 5
    )
    assert rows(table.rows_of(frame("id int", [(3,), (4,), (999,)]))) == [
        (3, "changed"),
        (4, "old"),
    ]
