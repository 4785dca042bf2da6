"""Tests for the side effects of the load jobs, beyond their query results."""

import pytest
from pyspark.sql.functions import lit, raise_error

from hopweave.domains.clinic import hospital, oncology_tables
from hopweave.domains.drugs.queries import drug_bridge_views
from hopweave.domains.news.queries import article_fact_edges
from hopweave.domains.packages.dependencies import lineage
from hopweave.domains.payments import neighbours, rings
from hopweave.domains.tokens import daily_table
from hopweave.sinks.catalog import create_scratch_namespace
from hopweave.sources.files import read_table
from tests.helpers import rows, values


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


def test_date_partitions_are_registered_once_and_pruned_on_read(spark, small, tmp_path):
    root = tmp_path / "days"
    table = f"{create_scratch_namespace(spark, 'test')}.transfers"
    transfers = read_table(spark, small, "token_transfers")
    daily_table.write_partitioned_by_date(transfers, str(root))
    files = sorted(root.rglob("*.parquet"))

    assert daily_table.load_dates(
        spark, str(root), table, "2026-01-02", "2026-01-02"
    ) == ["2026-01-02"]
    assert daily_table.load_dates(
        spark, str(root), table, "2026-01-01", "2026-01-03"
    ) == ["2026-01-01", "2026-01-03"]
    assert (
        daily_table.load_dates(spark, str(root), table, "2026-01-01", "2026-01-03")
        == []
    )
    assert rows(
        daily_table.daily_summary(spark.table(table)), "right(block_date, 1)", "load_no"
    ) == [
        ("1", 2),
        ("2", 1),
        ("3", 2),
    ]
    assert sorted(root.rglob("*.parquet")) == files

    # Corrupt a file outside the date range so the read fails unless its partition is pruned.
    next(root.glob("block_date=2026-01-03/*.parquet")).write_text("corrupted")
    expected = transfers.where("block_date IN ('2026-01-01', '2026-01-02')").count()
    assert (
        daily_table.read_dates(spark, table, "2026-01-01", "2026-01-02").count()
        == expected
    )


def test_publish_appends_overwrites_and_skips_empty_exports(spark, small, store):
    namespace = create_scratch_namespace(spark, "test")
    oncology_tables.export_tables(
        read_table(spark, small, "patients").withColumn("recurrence", lit("no")), store
    )
    blood_test_count = store["blood_test"].select("test_id").distinct().count()
    for mode, copies in (("append", 1), ("append", 2), ("overwrite", 1)):
        assert oncology_tables.publish_tables(store, namespace, mode) == ["recurrence"]
        assert (
            spark.table(f"{namespace}.blood_test").count() == copies * blood_test_count
        )
    assert not spark.catalog.tableExists(f"{namespace}.recurrence")


def test_graph_reflects_only_successful_updates(spark, frame):
    patients = frame("patient_id string, age double", [("1", 50.0), ("2", None)])
    table = hospital.publish_patients(
        patients, f"{create_scratch_namespace(spark, 'test')}.patient"
    )
    graph = hospital.build_patient_graph(table)
    with pytest.raises(Exception, match="disk full"):
        hospital.update_patient(table, "1", {"age": raise_error("disk full")})
    assert rows(graph.vertices("Patient")) == [("1", 50.0), ("2", None)]
    for patient_id in ("1", "1", "absent"):
        hospital.update_patient(table, patient_id, {"age": lit(99)})
        assert rows(graph.vertices("Patient")) == [("1", 99.0), ("2", None)]


def test_rings_are_ranked_by_descending_size(frame, store):
    cardholders = [(n, None, [{"card_id": 7 if n > 1 else None}]) for n in range(1, 5)]
    users = frame(
        "user_id bigint, fraud_money_transfer int, cards array<struct<card_id: bigint>>",
        cardholders,
    )
    rings.find_rings(
        users,
        frame("from_user_id bigint, to_user_id bigint", [(1, 2), (4, 3), (2, None)]),
        store,
    )
    actual = rows(store["user_component"], "place", "component_id", "user_id")
    assert actual == [(1, 3, 3), (2, 3, 4), (3, 1, 1), (4, 2, 2)]


def test_users_are_looked_up_by_id_and_ranked_by_attribute(frame):
    users = frame(
        "user_id bigint, guid string, fraud_money_transfer int",
        [(1, None, 0), (2, "b", 0), (3, "a", 1)],
    )
    transfers = frame(
        "transfer_id bigint, from_user_id bigint, to_user_id bigint", [(1, 3, 2)]
    )
    result = neighbours.find_neighbourhoods(
        users, transfers, frame("user_id bigint", [(2,), (2,), (9,)])
    )
    assert rows(result) == [(2, "in", 3, 1, "a", True), (2, "self", 2, 1, "b", False)]
    assert rows(
        neighbours.get_users_in_rank_range(users, "guid", 2, 3), "place", "user_id"
    ) == [(2, 2), (3, 1)]


def test_lineage_returns_transitive_dependents_of_selected_artifacts(frame):
    artifacts = [
        ("s", "service", ["a"]),
        ("a", "package", ["b"]),
        ("b", "package", None),
    ]
    registry = frame(
        "package_name string, kind string, dependencies array<string>", artifacts
    )
    result = lineage(
        registry, registry.where("package_name = 'b'"), "dependents", max_hops=6
    )
    assert rows(result, "path", "end_kind") == [
        ("b>a", "package"),
        ("b>a>s", "service"),
    ]


@pytest.mark.parametrize(
    ("query", "key"),
    [(drug_bridge_views, "view_name || edge_id"), (article_fact_edges, "fact_id")],
)
def test_generated_ids_are_non_null_unique_and_deterministic(
    spark, data_dir, query, key
):
    ids = values(query(spark, data_dir), key)
    assert len(set(ids) - {None}) == len(ids)
    assert values(query(spark, data_dir), key) == ids
