"""Test the path operators against brute-force enumeration on a graph with self-loops, parallel edges, cycles and a hub."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from hopweave.graph import adjacency, levels
from hopweave.graph import paths as search
from hopweave.graph.model import orient_edges
from hopweave.graph.path_counts import (
    count_non_backtracking_walks,
    count_simple_paths,
    count_trails,
)
from hopweave.graph.shortcuts import build_shortcuts
from tests.helpers import sorted_null_safe, largest_task_share, rows

PAIRS = [
    (0, 0),
    (0, 0),
    (0, 1),
    (0, 1),
    (1, 0),
    (1, 1),
    (1, 2),
    (2, 0),
    (2, 3),
    (3, 4),
    (4, 2),
    (0, 5),
    (0, 6),
    (7, 0),
]
STARTS = [0, 3, 6, 42]


def walks(start, edges, max_hops, unique):
    """Yield (vertices, edge IDs) for every walk from `start`, given edges as (src, dst, id) tuples."""
    frontier = [([start], [])]
    while frontier:
        yield from frontier
        frontier = [
            ([*visited, dst], [*edge_ids, edge_id])
            for visited, edge_ids in frontier
            for src, dst, edge_id in edges
            if src == visited[-1] and (max_hops is None or len(edge_ids) < max_hops)
            if not (
                unique == "vertex"
                and dst in visited
                or unique == "edge"
                and edge_id in edge_ids
            )
        ]


def all_walks(max_hops, unique):
    edges_with_ids = [(*pair, edge_id) for edge_id, pair in enumerate(PAIRS)]
    return [
        walk
        for start in STARTS
        for walk in walks(start, edges_with_ids, max_hops, unique)
    ]


@pytest.fixture(scope="module")
def edges(frame):
    return frame(
        "src int, dst int, edge int",
        [(*pair, n) for n, pair in enumerate([*PAIRS, (None, 1), (0, None)])],
    )


@pytest.fixture(scope="module")
def starts(frame):
    return frame("id int", [(start,) for start in [*STARTS, None]])


@pytest.fixture(params=["whole keys", "tiles"])
def either_join(request, monkeypatch):
    if request.param == "tiles":
        monkeypatch.setattr(adjacency, "CROWD_ROWS", 2)
        monkeypatch.setattr(adjacency, "EDGES_PER_SLICE", 2)


@pytest.mark.parametrize(
    ("min_hops", "max_hops", "unique"),
    [(0, 0, "vertex"), (0, 3, "edge"), (2, 2, None), (1, None, "vertex")],
)
def test_paths_match_brute_force(
    starts, edges, either_join, min_hops, max_hops, unique
):
    expected = [
        (v[0], v[-1], len(e), v, e)
        for v, e in all_walks(max_hops, unique)
        if len(e) >= min_hops
    ]
    result = search.paths(starts, edges, max_hops, min_hops, unique)
    assert rows(
        result, "start", "end", "hops", "vertices", "edges"
    ) == sorted_null_safe(expected)


def test_paths_to_targets_with_generated_edge_ids(frame, starts, edges):
    edges_with_ids = search.with_edge_identity(edges.drop("edge"))
    result = search.paths(
        starts, edges_with_ids, 3, unique="edge", targets=frame("id int", [(2,), (2,)])
    )
    assert rows(result, "vertices") == sorted_null_safe(
        (v,) for v, _ in all_walks(3, "edge") if v[-1] == 2
    )


def test_search_prunes_paths_that_cannot_reach_target_within_max_hops(
    frame, monkeypatch
):
    # Only two branches from the root reach the target: one in three hops, the other in five.
    tree = [
        (parent, 5 * parent + child) for parent in range(160) for child in range(1, 6)
    ] + [(200, 31)]
    staged, original_stage = [], levels.stage
    monkeypatch.setattr(
        levels, "stage", lambda df: staged.append(original_stage(df)) or staged[-1]
    )
    roots = frame("id int", [(0,), (2,)])
    targets = frame("id int", [(31,)])
    result = search.paths(roots, frame("src int, dst int", tree), 4, targets=targets)
    assert rows(result, "vertices") == [([0, 1, 6, 31],)]
    staged_paths = [
        path
        for df in staged
        if "vertices" in df.columns
        for (path,) in rows(df, "vertices")
    ]
    assert staged_paths == [[0], [0, 1], [0, 1, 6], [0, 1, 6, 31]]


def test_targets_only_filter_results_of_reach_and_temporal_paths(frame, starts, edges):
    temporal_edges = edges.withColumnRenamed("edge", "time")
    targets = frame("id int", [(3,), (5,), (77,)])
    for operator in (search.reach, search.temporal_paths):
        expected = rows(operator(starts, temporal_edges, 3).where("end IN (3, 5)"))
        assert (
            rows(operator(starts, temporal_edges, 3, targets=targets)) == expected
            and expected
        )


def test_paths_handles_empty_starts_and_rejects_unbounded_walks(frame, starts, edges):
    assert rows(search.paths(frame("id int"), edges, None)) == []
    with pytest.raises(ValueError, match="hop limit"):
        search.paths(starts, edges, None, unique=None)


def test_edges_without_ids_are_identified_by_endpoints(starts, edges):
    distinct_edges = [(*pair, pair) for pair in set(PAIRS)]
    expected = [
        (visited,)
        for start in STARTS
        for visited, edge_ids in walks(start, distinct_edges, 5, "edge")
        if edge_ids
    ]
    result = search.paths(starts, edges.drop("edge").distinct(), 5, unique="edge")
    assert rows(result, "vertices") == sorted_null_safe(expected)


@pytest.mark.parametrize(("max_hops", "include_start"), [(2, False), (None, True)])
def test_reach_returns_shortest_paths(
    starts, edges, either_join, max_hops, include_start
):
    shortest = {}
    for visited, edge_ids in sorted(
        all_walks(max_hops or 6, None), key=lambda walk: (len(walk[1]), walk[0])
    ):
        if edge_ids or include_start:
            shortest.setdefault((visited[0], visited[-1]), (len(edge_ids), visited))
    result = search.reach(starts, edges, max_hops, include_start, with_path=True)
    assert rows(result, "start", "end", "hops", "vertices") == sorted_null_safe(
        (*pair, *path) for pair, path in shortest.items()
    )


@pytest.mark.parametrize("hub_degree", [1, 4, 100])
def test_shortcuts_preserve_reachability_for_any_hub_threshold(
    spark, edges, hub_degree
):
    vertices = spark.range(9).selectExpr("int(id) AS id")
    edges_with_ids = [(*pair, edge_id) for edge_id, pair in enumerate(PAIRS)]
    expected = {
        (start, -visited[-1])
        for start in range(9)
        for visited, _ in walks(start, edges_with_ids, 3, None)
    }
    first_hop, second_hop = build_shortcuts(
        vertices, edges, vertices.selectExpr("id", "-id AS item"), 3, hub_degree
    )
    assert set(rows(first_hop.join(second_hop, "via"), "start", "item")) == expected


def test_small_frontier_at_hub_is_distributed_across_tasks(spark):
    hub_degree = 6_000
    hub_edges = spark.range(1, hub_degree + 1).selectExpr(
        "stack(2, id, 0L, 0L, -id) AS (src, dst)"
    )
    assert (
        largest_task_share(
            search.paths(
                spark.range(1, hub_degree + 1), hub_edges, 2, min_hops=2, unique=None
            )
        )
        < 0.45
    )


def test_deep_traversal_keeps_query_planning_cheap(frame):
    chain = frame("src int, dst int", [(vertex, vertex + 1) for vertex in range(20)])
    assert rows(search.reach(frame("id int", [(0,)]), chain, None), "max(hops)") == [
        (20,)
    ]


def test_temporal_paths_keep_earliest_arrival(starts, edges):
    earliest = {}
    for visited, edge_ids in all_walks(3, "vertex"):
        times = [edge_id // 2 for edge_id in edge_ids]
        if times and times == sorted(set(times)):
            earliest[tuple(visited)] = min(
                times[-1], earliest.get(tuple(visited), times[-1])
            )
    result = search.temporal_paths(
        starts, edges.withColumn("time", expr("edge div 2")), 3
    )
    assert rows(result, "vertices", "arrived_at") == sorted_null_safe(
        (list(visited), time) for visited, time in earliest.items()
    )


@pytest.mark.parametrize("max_hops", [1, 3, 5])
def test_trail_counts(starts, edges, max_hops):
    expected = Counter(
        (visited[-1], len(edge_ids))
        for visited, edge_ids in all_walks(max_hops, "edge")
        if edge_ids
    )
    assert rows(count_trails(starts, edges, max_hops)) == sorted_null_safe(
        (*key, count) for key, count in expected.items()
    )


@pytest.mark.parametrize("max_hops", [2, 3, 6])
def test_simple_path_counts(starts, edges, max_hops):
    expected = Counter(
        (visited[0], visited[-1], len(edge_ids))
        for visited, edge_ids in all_walks(max_hops, "vertex")
        if edge_ids
    )
    assert rows(count_simple_paths(starts, edges, max_hops)) == sorted_null_safe(
        (*key, n) for key, n in expected.items()
    )


def test_simple_paths_through_dense_layers_are_counted_without_enumeration(frame):
    width = 40
    layered_edges = [
        (layer + a, layer + 100 + b)
        for layer in range(0, 600, 100)
        for a in range(width)
        for b in range(width)
    ]
    counts = count_simple_paths(
        frame("id int", [(0,)]), frame("src int, dst int", layered_edges), 6
    )
    assert rows(counts.where("hops = 6"), "sum(paths)") == [(width**6,)]


def test_trails_through_hub_are_counted_without_enumeration(spark, frame):
    hub_degree = 30_000
    hub_edges = spark.range(10, 10 + hub_degree).selectExpr(
        "stack(3, 0L, id, id, 1L, 1L, -id) AS (src, dst)"
    )
    counts = count_trails(frame("id bigint", [(0,)]), hub_edges, 3)
    assert rows(counts.where("hops = 3"), "sum(paths)") == [(hub_degree**2,)]


def test_non_backtracking_walks_match_trails_when_graph_has_no_short_cycles(frame):
    rng = random.Random(4)
    bipartite_edges = sorted(
        {(rng.randrange(4), rng.randrange(4, 9)) for _ in range(16)}
    )
    bidirectional_edges = [
        edge for a, b in bipartite_edges for edge in ((a, b, (a, b)), (b, a, (a, b)))
    ]
    expected = Counter(
        (visited[-1], len(edge_ids))
        for visited, edge_ids in walks(0, bidirectional_edges, 4, "edge")
        if edge_ids
    )
    assert expected[0, 4] > 0
    result = count_non_backtracking_walks(
        frame("id int", [(0,)]), frame("src int, dst int", bipartite_edges), 4
    )
    assert rows(result) == sorted_null_safe(
        (*key, count) for key, count in expected.items()
    )


def test_descendants_in_deep_chains_and_cycles(frame):
    parents = {child: child - 1 for child in range(1, 71)} | {
        100: 102,
        101: 100,
        102: 101,
        103: 101,
        200: 200,
        201: 200,
    }
    tree = [(parent, child, child) for child, parent in parents.items()]
    roots = [0, 64, 70, 100, 200]
    result = search.descendant_paths(
        frame("id int", [(root,) for root in roots]),
        frame("src int, dst int, edge int", tree),
    )
    expected = [
        (v[0], v[-1], len(e), v)
        for root in roots
        for v, e in walks(root, tree, None, "vertex")
        if e
    ]
    assert rows(result, "start", "end", "hops", "vertices") == sorted_null_safe(
        expected
    )


def test_orient_edges(frame):
    edge = frame("src int, dst int, note string", [(1, 2, "x")])
    assert rows(orient_edges(edge, "in")) == [(2, 1, "x")]
    assert rows(orient_edges(edge, "both")) == [(1, 2, "x"), (2, 1, "x")]
