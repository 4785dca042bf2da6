"""Tests that bucketed adjacency traversal returns the same rows as a plain join without shuffling the edges."""

import pytest
from pyspark.sql.functions import input_file_name, lit

from hopweave import Match, PropertyGraph
from hopweave.domains.tokens.flows import compute_address_degrees
from hopweave.graph import adjacency
from hopweave.graph.adjacency import Adjacency
from hopweave.graph.levels import Level
from hopweave.graph.local_copy import copy_graph
from hopweave.plans import staging
from hopweave.sinks.catalog import create_scratch_namespace
from tests.helpers import (
    largest_task_share,
    plan,
    rows,
    rows_read,
    tables_exchanged_before_join,
)


@pytest.fixture
def fans(spark, monkeypatch, many_tasks):
    """Return the edges of a ring graph plus a hub connected to every ring vertex in both directions."""
    monkeypatch.setattr(adjacency, "EDGES_PER_SLICE", 4)
    return spark.range(1, 81).selectExpr(
        "stack(3, id, 0L, 0L, id, id, id % 80 + 1) AS (src, dst)"
    )


def test_hop_shuffles_only_frontier_and_avoids_hub_skew(spark, fans):
    level = Level.of(spark.range(5).selectExpr("id AS start", "id AS end"))
    extended_df = level.extend(Adjacency.of(fans, buckets=7))
    assert (
        plan(extended_df).count("Bucketed: true") == 2
        and tables_exchanged_before_join(extended_df) == []
    )
    assert rows(extended_df) == rows(fans.where("src < 5"))
    assert largest_task_share(extended_df) < 0.5


def test_duplicate_rows_and_edges_are_distributed_across_tasks(spark, many_tasks):
    level = Level.of(spark.range(4_000).selectExpr("0 AS end"))
    extended_df = level.extend(
        Adjacency.of(spark.range(4_000).selectExpr("0 AS src", "1 AS dst"))
    )
    assert largest_task_share(extended_df) < 0.4


def test_incoming_and_subsequent_hops_do_not_shuffle_local_copy_edges(spark, fans):
    graph = (
        PropertyGraph()
        .add_vertices("V", spark.range(81), "id")
        .add_edges("to", fans, ("V", "src"), ("V", "dst"))
    )
    local_copy = copy_graph(graph, namespace := create_scratch_namespace(spark, "copy"))

    def match_pattern(input_graph: PropertyGraph):
        start = Match.start(input_graph, "V", "a").where("a.id < 3")
        return (
            start.into("to", "b")
            .both("to", "c", edge="e")
            .select("a.id", "b.id", "e.src", "c.id")
        )

    result_df = match_pattern(local_copy)
    assert all(
        f"{namespace}.to_{table}" in plan(result_df)
        for table in ("in", "in_hubs", "out", "out_hubs")
    )
    assert [
        table for table in tables_exchanged_before_join(result_df) if ".to_" in table
    ] == []
    assert rows(result_df) == rows(match_pattern(graph))
    assert (
        spark.table(f"{namespace}.to_in_hubs")
        .select(input_file_name())
        .distinct()
        .count()
        > 4
    )
    assert (
        tables_exchanged_before_join(
            local_copy.edge_rows("to").join(local_copy.vertices("V").toDF("dst"), "dst")
        )
        != []
    )


@pytest.mark.parametrize("edges_per_slice", [4, 10_000])
def test_local_copy_degrees_stage_edges_once_and_shuffle_only_hubs(
    spark, fans, monkeypatch, edges_per_slice
):
    monkeypatch.setattr(adjacency, "EDGES_PER_SLICE", edges_per_slice)
    staged_dfs, copy_fn = [], staging._copy
    monkeypatch.setattr(
        staging,
        "_copy",
        lambda df, *args, **kwargs: staged_dfs.append(df)
        or copy_fn(df, *args, **kwargs),
    )
    # Vertex 7 is a hub in one direction only, and has a self-loop, a parallel edge and a bidirectional neighbour.
    edges = fans.union(spark.range(5, 15).selectExpr("id", "7L"))
    graph = PropertyGraph().add_vertices(
        "Address", spark.range(82).selectExpr("id", "id > 80 AS is_token"), "id"
    )
    graph.add_edges("Transfer", edges, ("Address", "src"), ("Address", "dst"))

    degrees_df = compute_address_degrees(
        copy_graph(graph, create_scratch_namespace(spark, "copy"))
    )
    shuffles = [node for node in plan(degrees_df).split("\n\n") if ") Exchange" in node]
    assert sum("other#" in node for node in shuffles) == (edges_per_slice == 4)
    assert sum("dst" in df.columns for df in staged_dfs) == 1
    assert rows(degrees_df) == rows(compute_address_degrees(graph))
    assert rows(
        degrees_df.where("address = 7"), "out_degree", "in_degree", "neighbours"
    ) == [(3, 12, 10)]


def build_address_graph(vertices, edges) -> PropertyGraph:
    graph = PropertyGraph().add_vertices(
        "Address", vertices.selectExpr("id", "false AS is_token"), "id"
    )
    return graph.add_edges(
        "Transfer", edges, ("Address", "src"), ("Address", "dst"), key="id"
    )


def test_hubs_add_no_extra_scans_to_local_copy_or_degrees(
    spark, monkeypatch, many_tasks
):
    monkeypatch.setattr(adjacency, "EDGES_PER_SLICE", 500)
    num_edges = 5_000
    endpoint_exprs = (
        "if(id % 5 = 0, 0L, id % 97) AS src",
        "if(id % 5 = 1, 1L, id % 89) AS dst",
    )
    graph = build_address_graph(
        spark.range(100), spark.range(num_edges).selectExpr("id", *endpoint_exprs)
    )
    with rows_read(spark) as copy_rows_read:
        local_copy = copy_graph(
            graph, namespace := create_scratch_namespace(spark, "copy")
        )
    with rows_read(spark) as query_rows_read:
        actual = rows(compute_address_degrees(local_copy))
    assert actual == rows(compute_address_degrees(graph))
    # The source is read once, and its staged copy once for the degrees and once per direction.
    assert (
        4 * num_edges <= copy_rows_read() < 4.5 * num_edges
        and 2 * num_edges <= query_rows_read() < 2.5 * num_edges
    )
    tables = {
        table.name
        for table in spark.catalog.listTables(namespace)
        if not table.isTemporary
    }
    assert tables == {
        "address",
        "transfer_out",
        "transfer_out_hubs",
        "transfer_in",
        "transfer_in_hubs",
    }
    bucket_expr = r"int(regexp_extract(input_file_name(), r'_(\d+)\.c000', 1))"
    for table, key in (("transfer_out", "src"), ("transfer_in_hubs", "src, _slice")):
        assert set(
            rows(
                spark.table(f"{namespace}.{table}"),
                f"{bucket_expr} = pmod(hash({key}), 7)",
            )
        ) == {(True,)}


@pytest.mark.parametrize(
    ("links", "expected"),
    [
        ([], [(0, 0, 0), (0, 0, 0), (0, 0, 0)]),
        (["a-", "-a", "--"] * 3, [(0, 0, 0), (0, 0, 0), (0, 0, 0)]),
        (["ab"] * 3, [(3, 0, 1), (0, 3, 1), (0, 0, 0)]),
        (["ba", "ba", "ca", "a-"], [(0, 3, 2), (2, 0, 1), (1, 0, 1)]),
        (["ba", "ba", "ca", "aa", "ab", "-c"], [(2, 4, 2), (2, 1, 1), (1, 0, 1)]),
    ],
    ids=[
        "no edges",
        "null ends",
        "only hubs",
        "a hub that never sends",
        "a hub that seldom sends",
    ],
)
def test_local_copy_degrees_handle_edge_cases(
    spark, frame, monkeypatch, links, expected
):
    monkeypatch.setattr(adjacency, "EDGES_PER_SLICE", 2)
    edges = (
        frame("src string, dst string", links)
        .replace("-", None)
        .withColumn("id", lit("repeated"))
    )
    local_copy = copy_graph(
        build_address_graph(frame("id string", "abc"), edges),
        create_scratch_namespace(spark, "copy"),
    )
    actual = rows(
        compute_address_degrees(local_copy),
        "address",
        "out_degree",
        "in_degree",
        "neighbours",
    )
    assert actual == [
        (address, *degrees) for address, degrees in zip("abc", expected, strict=True)
    ]
