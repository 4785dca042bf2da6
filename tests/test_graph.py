"""Tests for pattern matching on a small graph of people and the software they created."""

import pytest
from pyspark.sql.functions import desc, expr

from hopweave import Match, PropertyGraph
from hopweave.graph.integrity import integrity_report
from hopweave.graph.local_copy import copy_graph
from hopweave.graph.model import ANY_EDGE, ANY_VERTEX
from hopweave.graph.paths import paths
from hopweave.sinks.catalog import create_scratch_namespace
from tests.helpers import (
    sorted_null_safe,
    largest_task_share,
    most_rows_made,
    plan,
    rows,
    values,
)

EDGES_SCHEMA = "id int, a int, b int, weight double"


@pytest.fixture(scope="module")
def graph(frame):
    people = [
        (1, "ann", 29, None),
        (2, "bob", 27, 1),
        (4, "cy", 32, 1),
        (6, "dee", 35, 99),
        (None, "nobody", 1, 1),
    ]
    software = [(3, "lathe"), (5, "reed"), (1, "unused")]
    knows = [(7, 1, 2, 0.5), (8, 1, 4, 1.0), (13, 1, 99, 0.1), (14, None, 2, 0.1)]
    created = [(9, 1, 3, 0.4), (10, 4, 5, 1.0), (11, 4, 3, 0.4), (12, 6, 3, 0.2)]
    return (
        PropertyGraph()
        .add_vertices(
            "Person", frame("id int, name string, age int, boss int", people), "id"
        )
        .add_vertices("Software", frame("id int, name string", software), "id")
        .add_edges(
            "knows",
            frame(EDGES_SCHEMA, knows),
            ("Person", "a"),
            ("Person", "b"),
            key="id",
        )
        .add_edges(
            "created",
            frame(EDGES_SCHEMA, created),
            ("Person", "a"),
            ("Software", "b"),
            key="id",
        )
        .add_edges(
            "calls",
            frame("a int, b int", [(2, 2), (2, 6), (2, 6)]),
            ("Person", "a"),
            ("Person", "b"),
        )
        .add_foreign_key("reports_to", ("Person", "boss"), ("Person", "id"))
    )


@pytest.fixture
def people(graph):
    return Match.start(graph, "Person", "p")


def test_incoming_hop_finds_software_creator(graph):
    creators = (
        Match.start(graph, "Software", "s")
        .where("s.name = 'reed'")
        .into("created", "p")
    )
    assert rows(creators.select("p.name")) == [("cy",)]


def test_match_results_support_dataframe_operations(people):
    over_thirty_df = people.where("p.age > 30").select("p.name", "p.age")
    assert [row.name for row in over_thirty_df.orderBy(desc("age")).collect()] == [
        "dee",
        "cy",
    ]
    assert rows(people.select("p.name").orderBy("name").offset(1).limit(2)) == [
        ("bob",),
        ("cy",),
    ]


def test_paths_include_edge_ids(graph):
    matches = (
        Match.start_at(graph, "Person[1]", "p")
        .out("knows", "f", edge="k")
        .out("created", "s")
    )
    assert values(matches.select(path=matches.path("p", "k", "f", "s")), "path") == [
        ["Person[1]", "knows[8]", "Person[4]", "Software[3]"],
        ["Person[1]", "knows[8]", "Person[4]", "Software[5]"],
    ]


def test_excludes_edges_with_null_or_dangling_endpoints(graph, people):
    assert rows(graph.edges("knows"), "src", "dst") == [(1, 2), (1, 4)]
    assert rows(people.out("reports_to", "boss").select("p.id", "boss.id")) == [
        (2, 1),
        (4, 1),
    ]
    assert rows(
        people.into("reports_to", "staff", edge="e").select("p.id", "e.id")
    ) == [(1, 2), (1, 4)]


def test_parallel_edges_and_self_loops_are_not_deduplicated(graph):
    assert values(
        Match.start_at(graph, "Person[2]", "p").both("calls", "q").rows, "q.id"
    ) == [2, 2, 6, 6]


def test_hop_with_multiple_edge_labels(people):
    assert values(
        people.where("p.id = 2").out(["calls", "reports_to"], "q").rows, "q.id"
    ) == [1, 2, 6, 6]
    with pytest.raises(ValueError, match="one vertex label"):
        people.out(["knows", "created"], "q")


def test_optional_hop_predicate_preserves_unmatched_rows(people):
    matches = people.out("created", "s", edge="c", where="c.weight >= 1", optional=True)
    assert dict(rows(matches.select("p.name", "s.name"))) == {
        "ann": None,
        "bob": None,
        "cy": "reed",
        "dee": None,
    }


@pytest.mark.parametrize("optional", [False, True])
@pytest.mark.parametrize(
    ("label", "direction"), [("knows", "out"), ("reports_to", "in")]
)
def test_hop_predicate_can_reference_earlier_aliases(
    people, label, direction, optional
):
    older = people.where("p.id = 1").hop(
        label, direction, "q", where="q.age > p.age", optional=optional
    )
    assert rows(older.select("q.name")) == [("cy",)]


def test_neighbour_filters_and_degree(people):
    assert values(
        people.having("created", "out", where="other.name = 'lathe'").rows, "p.id"
    ) == [1, 4, 6]
    assert values(people.lacking("knows", "both").rows, "p.id") == [6]
    assert dict(rows(people.degree("knows", "out", "n").rows, "p.id", "n")) == {
        1: 2,
        2: 0,
        4: 0,
        6: 0,
    }


def test_patterns_support_branches_and_cycles(people):
    co_creators = (
        people.out("created", "s").back("p").out("knows", "f").out("created", "s")
    )
    assert rows(co_creators.select("p.name", "f.name", "s.name")) == [
        ("ann", "cy", "lathe")
    ]


def test_start_is_restricted_to_given_vertex_ids(graph, frame):
    assert values(
        Match.start(
            graph, "Person", "p", among=frame("id int", [(4,), (4,), (8,)])
        ).rows,
        "p.name",
    ) == ["cy"]


def test_unlabelled_graph_traverses_across_labels(graph):
    unlabelled = graph.unlabelled(["knows", "created"])
    neighbours = (
        Match.start(unlabelled, ANY_VERTEX, "v")
        .where("v.properties.name = 'cy'")
        .both(ANY_EDGE, "w")
    )
    assert values(neighbours.rows, "w.properties.name") == ["ann", "lathe", "reed"]
    two_hop_df = paths(
        unlabelled.vertices(ANY_VERTEX).select("id"),
        unlabelled.edges(ANY_EDGE),
        2,
        min_hops=2,
    )
    assert values(two_hop_df, "end") == ["Software[3]", "Software[5]"]


def test_lookup_by_element_id(graph, frame):
    assert rows(graph.vertex("Software[1]")) == [
        ("Software[1]", "Software", {"id": "1", "name": "unused"})
    ]
    assert rows(graph.vertex("Person[01]")) == rows(graph.vertex("Person[x]")) == []
    ids_df = frame(
        "element_id string",
        [("Person[1]",), ("Software[1]",), ("Software[1]",), ("Person[3]",)],
    )
    assert values(graph.vertices_by_id(ids_df), "properties.name") == ["ann", "unused"]


def test_point_lookup_uses_predicate_pushdown(spark, store):
    store.commit({"t": spark.range(9).selectExpr("id AS user_id")})
    assert "EqualTo(user_id,7)" in plan(
        PropertyGraph().add_vertices("User", store["t"], "user_id").vertex("User[7]")
    )


def test_composite_keys(frame):
    vertices = frame("code string, version int", [("A", 9), ("A", 10), ("B", None)])
    edges = frame(
        "c1 string, v1 int, c2 string, v2 int", [("A", 9, "A", 10), ("B", None, "A", 9)]
    )
    graph = PropertyGraph().add_vertices("Code", vertices, ["code", "version"])
    graph.add_edges("became", edges, ("Code", ["c1", "v1"]), ("Code", ["c2", "v2"]))
    assert rows(graph.all_edges(), "from_id", "to_id") == [("Code[A,9]", "Code[A,10]")]
    assert graph.vertex("Code[A,10]").count() == 1


def test_element_counts_and_integrity_report(graph):
    report_df = integrity_report(graph)
    assert rows(report_df) == sorted_null_safe(
        [
            ("Person", "vertex", 4, 0, 0, 0, 0),
            ("Software", "vertex", 3, 0, 1, 0, 0),
            ("knows", "edge", 2, 0, 0, 1, 1),
            ("created", "edge", 4, 0, 0, 0, 0),
            ("calls", "edge", 3, 1, 0, 0, 0),
            ("reports_to", "edge", 2, 0, 0, 1, 1),
        ]
    )
    assert rows(graph.element_counts()) == rows(report_df, "label", "kind", "elements")


def test_local_copy_matches_source_graph_and_avoids_shuffle(spark, graph, many_tasks):
    local_copy = copy_graph(graph, create_scratch_namespace(spark, "copy"))
    edge_columns = ["label", "from_id", "to_id"]
    assert rows(local_copy.all_edges(), *edge_columns) == rows(
        graph.all_edges(), *edge_columns
    )
    assert local_copy.edges("calls").select("id").distinct().count() == 3
    outgoing_df = (
        local_copy.vertices("Person")
        .alias("p")
        .join(local_copy.edge_rows("knows"), expr("p.id = src"))
    )
    assert "Exchange" not in plan(outgoing_df)
    friends_df = outgoing_df.join(
        local_copy.vertices("Person").alias("friend"), expr("dst = friend.id")
    )
    matched_df = Match.start(local_copy, "Person", "p").out("knows", "friend").rows
    assert plan(matched_df).count("Exchange") == plan(friends_df).count("Exchange")
    assert rows(matched_df, "p.id", "friend.id") == rows(
        friends_df, "p.id", "friend.id"
    )


@pytest.mark.parametrize("optional", [False, True])
def test_two_hops_through_hub_avoid_task_skew(spark, optional):
    num_spokes = 6_000
    edges = (
        spark.range(1, num_spokes + 1)
        .selectExpr("stack(2, id, 0L, 0L, -id) AS (a, b)")
        .where("b > -1500")
    )
    hub_graph = PropertyGraph().add_vertices(
        "V", spark.range(-num_spokes, num_spokes + 1), "id"
    )
    hub_graph.add_edges("to", edges, ("V", "a"), ("V", "b"))
    two_hop_df = (
        Match.start(hub_graph, "V", "a")
        .where("a.id > 0")
        .out("to", "b")
        .out("to", "c", optional=optional)
        .rows
    )
    assert (
        two_hop_df.count() == num_spokes * 1_499
        and largest_task_share(two_hop_df) < 0.6
    )


@pytest.mark.parametrize("key", ["id", None])
def test_parallel_edges_through_hub_avoid_task_skew(spark, configure, key):
    configure({"spark.sql.shuffle.partitions": "12"})
    edges = spark.range(8_000).selectExpr(
        "id % 2 AS a", "id % 2 + 1 AS b", *filter(None, [key])
    )
    hub_graph = (
        PropertyGraph()
        .add_vertices("V", spark.range(3), "id")
        .add_edges("to", edges, ("V", "a"), ("V", "b"), key)
    )
    two_hop_df = Match.start(hub_graph, "V", "a").out("to", "b").out("to", "c").rows
    assert two_hop_df.count() == 4_000**2 and largest_task_share(two_hop_df) < 0.4


def test_selective_hop_returns_same_matches_as_where_predicate(people):
    def build_patterns(option: str) -> list[Match]:
        software_kwargs = {option: "s.name = 'lathe' AND c.weight > 0.3", "edge": "c"}
        age_kwargs = {option: "q.age < 30"}
        return [
            people.out("knows", "f")
            .out("created", "s", **software_kwargs)
            .back("p")
            .out("calls", "q", optional=True),
            people.into("reports_to", "f")
            .out("created", "s")
            .back("f")
            .out("reports_to", "q", **age_kwargs),
        ]

    for selective, baseline in zip(
        build_patterns("only"), build_patterns("where"), strict=True
    ):
        expected = rows(baseline.rows, "p.id", "f.id", "s.id", "q.id")
        assert (
            rows(selective.rows, "p.id", "f.id", "s.id", "q.id") == expected
            and expected
        )


def test_selective_last_hop_avoids_intermediate_row_explosion(spark):
    # Joining in order would produce num_spokes ** 2 rows after two hops. Only two hub edges lead to the target vertex.
    num_spokes = 30_000
    edges = spark.range(1, num_spokes + 1).selectExpr(
        f"stack(3, id, 0L, 0L, -id, -id, {num_spokes} + 1 + id div 2) AS (a, b)"
    )
    hub_graph = PropertyGraph().add_vertices(
        "V", spark.range(-num_spokes, 2 * num_spokes), "id"
    )
    hub_graph.add_edges("to", edges, ("V", "a"), ("V", "b"))
    with most_rows_made(spark) as max_output_rows:
        matches = (
            Match.start(hub_graph, "V", "a")
            .out("to", "b")
            .out("to", "c")
            .out("to", "d", only=f"d.id = {num_spokes + 4}")
        )
        assert rows(matches.rows.groupBy("c.id").count()) == [
            (-6, num_spokes),
            (-7, num_spokes),
        ]
    assert max_output_rows() <= 3 * num_spokes
