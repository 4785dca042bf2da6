"""Test triangles and cyclic patterns against brute-force enumeration and on a graph with a high-degree hub."""

import random
from collections import Counter
from itertools import combinations

import pytest

from hopweave import Match, PropertyGraph
from hopweave.graph.triangles import triangle_cycles, triangles
from tests.helpers import sorted_null_safe, most_rows_made, rows

RNG = random.Random(8)
PAIRS = [(RNG.randrange(14), RNG.choice([0, RNG.randrange(14)])) for _ in range(90)]
HUB_DEGREE = 60_000


@pytest.fixture(scope="module")
def graph(frame):
    edges_df = frame(
        "id int, a int, b int",
        [(n, *pair) for n, pair in enumerate([*PAIRS, (None, 0), (0, 99), (99, 1)])],
    )
    vertices_df = frame("id int", [(vertex,) for vertex in range(14)])
    return (
        PropertyGraph()
        .add_vertices("V", vertices_df, "id")
        .add_edges("to", edges_df, ("V", "a"), ("V", "b"), key="id")
    )


@pytest.fixture(scope="module")
def hub(spark):
    """Return edges n -> 0 and 0 -> -n around hub 0, plus -n -> n to close a triangle for every 100th n."""
    edges_df = spark.range(1, HUB_DEGREE + 1).selectExpr(
        "stack(3, id, 0L, 0L, -id, -id, id) AS (src, dst)"
    )
    return edges_df.where("src >= 0 OR src % 100 = 0")


def test_triangle_cycles_counts_edges_and_directed_cycles(graph):
    counts = Counter(PAIRS)
    undirected = {
        pair: counts[pair] + counts[pair[::-1]] for pair in combinations(range(14), 2)
    }
    expected = [
        (
            a,
            b,
            c,
            undirected[a, b] + undirected[b, c] + undirected[a, c],
            counts[a, b] * counts[b, c] * counts[c, a],
            counts[a, c] * counts[c, b] * counts[b, a],
        )
        for a, b, c in combinations(range(14), 3)
        if undirected[a, b] and undirected[b, c] and undirected[a, c]
    ]
    assert (
        rows(triangle_cycles(graph.edges("to"))) == sorted_null_safe(expected)
        and len(expected) > 30
    )


def test_empty_graph_has_no_triangles(frame):
    assert rows(triangles(frame("src string, dst string"))) == []


def test_triangles_avoids_wedge_enumeration_at_hub(spark, hub):
    with most_rows_made(spark) as get_peak_rows:
        assert rows(triangles(hub)) == sorted_null_safe(
            (-n, 0, n) for n in range(100, HUB_DEGREE + 1, 100)
        )
    assert HUB_DEGREE < get_peak_rows() < 5 * HUB_DEGREE


def test_cyclic_pattern_preserves_self_loops_and_parallel_edges(graph):
    edges = list(enumerate(PAIRS))
    wedges = [
        (x, y, a, c) for x, (a, b) in edges for y, (source, c) in edges if source == b
    ]
    expected = [
        (x, y, z)
        for x, y, a, c in wedges
        for z, pair in edges
        if pair == (c, a) and y != z
    ]
    two_hops = (
        Match.start(graph, "V", "a").out("to", "b", edge="x").out("to", "c", edge="y")
    )
    cycles = two_hops.out("to", "a", edge="z", where="y.id != z.id")
    assert rows(cycles.select("x.id", "y.id", "z.id")) == sorted_null_safe(expected)


def test_matches_four_cycle_closed_from_start_vertex(graph):
    paths = [
        (a, b, c) for a, b in PAIRS for source, c in PAIRS if source == b and a == 3
    ]
    expected = [
        (*path, d)
        for path in paths
        for d, c in PAIRS
        if c == path[2]
        for pair in PAIRS
        if pair == (3, d)
    ]
    cycles = (
        Match.start_at(graph, "V[3]", "a")
        .out("to", "b")
        .out("to", "c")
        .into("to", "d")
        .back("a")
        .out("to", "d")
    )
    assert (
        rows(cycles.select("a.id", "b.id", "c.id", "d.id"))
        == sorted_null_safe(expected)
        and expected
    )


def test_cyclic_pattern_avoids_wedge_enumeration_at_hub(spark, hub):
    graph = PropertyGraph().add_vertices(
        "V", spark.range(-HUB_DEGREE, HUB_DEGREE + 1), "id"
    )
    graph.add_edges("to", hub, ("V", "src"), ("V", "dst"))
    with most_rows_made(spark) as get_peak_rows:
        cycles = (
            Match.start(graph, "V", "a")
            .where("a.id > 0")
            .out("to", "b")
            .out("to", "c")
            .out("to", "a")
        )
        assert rows(cycles.select("a.id", "b.id", "c.id")) == sorted_null_safe(
            (n, 0, -n) for n in range(100, HUB_DEGREE + 1, 100)
        )
    assert get_peak_rows() < 5 * HUB_DEGREE
