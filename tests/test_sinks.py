from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import col, count

from hopweave import TableStore
from hopweave.plans import staging
from hopweave.sinks import catalog
from hopweave.sinks.validation import required, validate
from hopweave.sources.folders import Folder
from tests.helpers import rows, utc, values


def test_commits_are_visible_to_other_readers(spark, store):
    reader = TableStore(spark, store.root)
    assert reader.get("log") is None
    store.commit(
        {"state": spark.range(1)}, {"log": spark.range(1)}, marks={"position": 1}
    )
    store.commit(
        {"state": spark.range(5, 6)}, {"log": spark.range(5, 6)}, marks={"position": 2}
    )
    assert (
        values(reader["state"], "id"),
        values(reader["log"], "id"),
        reader.mark("position"),
    ) == ([5], [0, 5], 2)
    assert rows(reader.row_counts()) == [("log", 2), ("state", 1)]


def test_failed_commit_leaves_store_unchanged(spark, store):
    store.commit({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(1).selectExpr("bigint(raise_error('disk full')) AS id")
    with pytest.raises(Exception, match="disk full"):
        store.commit({"a": spark.range(9), "b": failing_df}, marks={"done": 1})
    assert (store["a"].count(), store["b"].count(), store.mark("done")) == (1, 1, None)
    TableStore(spark, store.root).commit(append={"a": spark.range(5, 6)})
    assert (values(store["a"], "id"), store.superseded("a")) == (
        [0, 5],
        [f"{store.root}/a/batch_no=2"],
    )


def test_table_can_be_overwritten_from_its_own_snapshot(spark, store):
    store.commit({"t": spark.range(2)})
    snapshot = store["t"]
    store.commit({"t": snapshot.selectExpr("id + 1 AS id")})
    assert (values(snapshot, "id"), values(store["t"], "id")) == ([0, 1], [1, 2])


def test_append_rejects_schema_mismatch(spark, store):
    store.commit({"t": spark.range(1)})
    with pytest.raises(ValueError, match="can't append"):
        store.commit(append={"t": spark.range(1).selectExpr("string(id) AS id")})


def test_compact_and_drop_do_not_delete_files(spark, store):
    for i in range(3):
        store.commit(append={"t": spark.range(i, i + 1)})
    assert store.superseded("t") == []
    store.compact("t")
    assert (len(store.superseded("t")), values(store["t"], "id")) == (3, [0, 1, 2])
    store.drop(["t", "absent"])
    assert store.names() == []
    assert [Path(folder).exists() for folder in store.superseded("t")] == [True] * 4


def test_upserts_write_only_incoming_rows_to_partitioned_parquet(spark, frame, store):
    store.commit(
        {"t": spark.range(1_000).selectExpr("id", "5 AS version", "'bulk' AS note")}
    )
    for changes in (
        [(1, 6, "newer"), (2, 4, "stale"), (3, 5, "tied")],
        [(1, 6, "again"), (-1, 0, "added")],
    ):
        store.commit(
            append={"t": frame("id bigint, version int, note string", changes)}
        )
    raw_df = spark.read.parquet(f"{store.root}/t").where(store.current_batches("t"))
    assert rows(raw_df.groupBy("batch_no").count()) == [(1, 1_000), (2, 3), (3, 2)]

    expected = [(-1, 0, "added"), (1, 6, "again"), (3, 5, "tied")]
    assert (
        rows(store.latest("t", ["id"], ["version"]).where("note != 'bulk'")) == expected
    )
    store.compact("t", ["id"], ["version"])
    assert (rows(store["t"].where("note != 'bulk'")), store["t"].count()) == (
        expected,
        1_001,
    )


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_exports_round_trip(frame, store, file_format):
    notes = [
        'a, "b"',
        "two\nlines",
        "cr\r\nlf",
        "ends in cr\r",
        " padded ",
        "back\\slash\\",
        '"',
        "#1",
        "𝒜",
        None,
    ]
    df = frame(
        "note string, seen timestamp",
        [(note, utc("2025-01-02 03:04:05.678901")) for note in notes],
    )
    store.commit({"t": df}, file_format=file_format)
    assert rows(store["t"]) == rows(df)


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish("1.json", b"first")
    with pytest.raises(FileExistsError):
        folder.publish("1.json", b"second")
    assert (tmp_path / "1.json").read_text() == "first"


def test_validate_reports_failed_rules_in_order(frame):
    people = frame("name string, age int", [(" ", 1), ("", None), (None, 3), ("x", -1)])
    accepted, rejected = validate(
        people, {"name": required("name"), "age": col("age") >= 0}
    )
    assert rows(accepted) == [(" ", 1)]
    assert values(rejected, "failed") == ["age", "name", "name,age"]


def test_catalog_table_lifecycle(spark, frame):
    table = f"{catalog.create_scratch_namespace(spark, 'test')}.people"
    catalog.create_table(
        spark,
        table,
        "id bigint, day string",
        partition_by=["day"],
        properties={"note": "it's here"},
    )
    batch = frame("day string, id string", [("a/b", "1")])
    catalog.insert(batch, table)
    catalog.insert(batch, table)
    assert rows(spark.table(table)) == [(1, "a/b")] * 2
    assert catalog.partitions(spark, table) == [{"day": "a/b"}]
    assert ("note", "it's here") in rows(spark.sql(f"SHOW TBLPROPERTIES {table}"))
    files = spark.table(table).inputFiles()
    catalog.publish(spark.range(1), table, mode="overwrite")
    assert rows(spark.table(table)) == [(0,)]
    catalog.drop_tables(spark, [table, table])
    assert not spark.catalog.tableExists(table)
    assert all(Path(unquote(urlparse(file).path)).exists() for file in files)


def test_drop_tables_rejects_managed_table(spark):
    table = f"{catalog.create_scratch_namespace(spark, 'test')}.managed"
    spark.range(1).write.saveAsTable(table)
    with pytest.raises(ValueError, match="not an external table"):
        catalog.drop_tables(spark, [table])
    assert spark.table(table).count() == 1


def test_store_tables_are_registered_as_catalog_views(spark, store):
    namespace = catalog.create_scratch_namespace(spark, "test")
    store.commit({"export": spark.range(1)}, file_format="csv")
    for expected_count in (2, 4):
        store.commit(append={"shop.orders": spark.range(2), "nothing": spark.range(0)})
        catalog.create_store_views(store, namespace)
        assert (
            spark.table(f"{namespace}.shop_orders").count(),
            spark.table(f"{namespace}.nothing").count(),
        ) == (expected_count, 0)
    assert not spark.catalog.tableExists(f"{namespace}.export")


def test_intermediate_results_are_staged_in_checkpoint_dir(spark):
    staged = staging.stage(spark.range(3))
    checkpoint_dir = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert all(checkpoint_dir in path for path in staged.inputFiles())
    assert spark.conf.get("spark.checkpoint.dir", "") in checkpoint_dir
    assert (
        staging.materialise_with_metric(
            staging.checkpoint, spark.range(3).where("id > 5"), count("*")
        )[1]
        == 0
    )
