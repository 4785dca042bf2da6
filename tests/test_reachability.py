"""Test bitset reachability, strongly connected components and distance indexes against a pure-Python BFS."""

import random
from collections import Counter
from decimal import Decimal
from functools import cache

import pytest

from hopweave.domains.packages.dependencies import plan_rebuild
from hopweave.graph import condensation, strong_components
from hopweave.graph.distances import distances_to
from hopweave.graph.reach_sets import STARTS_PER_BLOCK, ReachSets
from hopweave.graph.strong_components import (
    edges_on_cycles,
    strongly_connected_components,
)
from tests.helpers import sorted_null_safe, most_rows_made, rows

EDGES_SCHEMA = "src int, dst int"


def shortest_hop_counts(pairs: list[tuple]) -> dict[tuple, int]:
    """Return the length of the shortest non-empty path for each reachable (start, end) pair."""
    successors, distances = {}, {}
    for src, dst in pairs:
        if src is not None and dst is not None:
            successors.setdefault(src, set()).add(dst)
    for start in successors:
        frontier, hops = {start}, 0
        while frontier := {
            dst
            for src in frontier
            for dst in successors.get(src, ())
            if (start, dst) not in distances
        }:
            hops += 1
            distances |= {(start, end): hops for end in frontier}
    return distances


def random_pairs(seed: int, num_vertices: int, num_edges: int) -> list[tuple]:
    rng = random.Random(seed)
    pairs = [
        (rng.randrange(num_vertices), rng.randrange(num_vertices))
        for _ in range(num_edges)
    ]
    return [*pairs, *pairs[:5], (3, 3), (None, 1), (2, None)]


@pytest.mark.parametrize(
    ("vertices", "edges", "max_hops"),
    [(3 * STARTS_PER_BLOCK, 4_000, 3), (25, 70, None)],
)
def test_reach_sets_match_bfs_from_each_start(frame, vertices, edges, max_hops):
    shared_leaf_edges = [
        (hub, vertices + leaf) for hub in (0, 1) for leaf in range(4)
    ] + [(vertices, 0)]
    pairs = random_pairs(1, vertices, edges) + shared_leaf_edges
    groups = {
        vertex: None if vertex % 9 else "ninth"
        for vertex in range(vertices + 4)
        if vertex % 10 != 7
    }
    distances = {
        pair: n
        for pair, n in shortest_hop_counts(pairs).items()
        if pair[0] in groups and n <= (max_hops or n)
    }
    starts = frame("id int, kind string", [*groups.items(), (0, "ninth"), (None, None)])
    reach_sets = ReachSets.of(starts, frame(EDGES_SCHEMA, pairs), max_hops)

    counts = Counter(
        (end, groups[start], hops)
        for (start, end), hops in distances.items()
        if start != end
    )
    assert rows(reach_sets.counts()) == sorted_null_safe(
        (*key, count) for key, count in counts.items()
    )
    cycles = [
        (start, groups[start], hops)
        for (start, end), hops in distances.items()
        if start == end
    ]
    assert rows(reach_sets.cycles()) == sorted_null_safe(cycles) and len(cycles) > 3


def test_reach_sets_sum_start_weights_without_64_bit_overflow(frame):
    num_vertices = STARTS_PER_BLOCK + 200
    rng = random.Random(7)
    pairs = [*random_pairs(7, num_vertices, 2_500), (4, 5), (5, 4), (6, 5), (8, 5)]
    weights = {
        vertex: rng.choice([None, 0, 1, -7, rng.randrange(10**9)])
        for vertex in range(10, num_vertices)
    }
    weights |= {3: -(2**63), 4: 2**63 - 1, 6: 2**63 - 1, 8: 2**63 - 1}
    incoming_weights = {}
    for (start, end), hops in shortest_hop_counts(pairs).items():
        if start != end and hops <= 2:
            incoming_weights.setdefault((end, hops), []).append(weights.get(start) or 0)
    reach_sets = ReachSets.of(
        frame("id int", [(vertex,) for vertex in range(num_vertices)]),
        frame(EDGES_SCHEMA, pairs),
        2,
    )
    expected = [
        (*key, len(start_weights), Decimal(sum(start_weights)))
        for key, start_weights in incoming_weights.items()
    ]
    assert rows(
        reach_sets.totals(frame("id int, weight bigint", weights.items()))
    ) == sorted_null_safe(expected)
    with pytest.raises(TypeError, match="whole numbers"):
        reach_sets.totals(frame("id int, weight double"))


def test_weights_propagate_through_hub_without_enumerating_pairs(spark):
    num_sources = 60_000
    sources = spark.range(1, num_sources + 1).selectExpr("id", "id AS weight")
    edges = sources.selectExpr("stack(2, id, 0L, 0L, -id) AS (src, dst)")
    with most_rows_made(spark) as max_output_rows:
        totals = ReachSets.of(sources.select("id"), edges, 2).totals(sources)
        result = rows(totals.groupBy("hops", "starts", "weight").count())
    assert result == [
        (hops, num_sources, num_sources * (num_sources + 1) // 2, num_endpoints)
        for hops, num_endpoints in ((1, 1), (2, num_sources))
    ]
    assert max_output_rows() < 5 * num_sources


def test_reach_sets_handle_empty_edges_and_reject_zero_max_hops(frame):
    assert (
        rows(ReachSets.of(frame("id int", [(1,)]), frame(EDGES_SCHEMA), None).counts())
        == []
    )
    with pytest.raises(ValueError, match="at least 1"):
        ReachSets.of(frame("id int"), frame(EDGES_SCHEMA), 0)


def test_strongly_connected_components_group_mutually_reachable_vertices(frame):
    chained_rings = [
        (200 + 3 * ring + i, 200 + 3 * ring + (i + 1) % 3)
        for ring in range(5)
        for i in range(3)
    ]
    chained_rings += [(200 + 3 * ring, 203 + 3 * ring) for ring in range(4)]
    bidirectional_chain = [
        pair for v in range(300, 330) for pair in ((v, v + 1), (v + 1, v))
    ]
    pairs = random_pairs(2, 150, 210) + chained_rings + bidirectional_chain
    distances = shortest_hop_counts(pairs)
    vertices = range(335)
    expected = [
        (
            v,
            min(
                u
                for u in vertices
                if u == v or (u, v) in distances and (v, u) in distances
            ),
        )
        for v in vertices
    ]
    result = strongly_connected_components(
        frame("id int", [(v,) for v in vertices]), frame(EDGES_SCHEMA, pairs)
    )
    assert rows(result) == sorted_null_safe(expected)


def test_strongly_connected_components_converge_quickly_on_long_ring(
    spark, monkeypatch
):
    length = 2_000
    calls = []
    original_spread = strong_components._spread
    monkeypatch.setattr(
        strong_components,
        "_spread",
        lambda *args: calls.append(1) or original_spread(*args),
    )
    ring = spark.range(length).selectExpr("id AS src", f"(id + 1) % {length} AS dst")
    result = strongly_connected_components(spark.range(length), ring)
    assert (
        rows(result.groupBy("component").count()) == [(0, length)] and len(calls) < 25
    )


def test_edges_on_cycles_returns_only_self_loops_in_otherwise_acyclic_graph(frame):
    edges = frame(
        "src string, dst string",
        [("a", "b"), ("b", "b"), ("b", "b"), ("b", "c"), ("a", "c"), (None, "a")],
    )
    assert rows(edges_on_cycles(edges)) == [("b", "b", "b")]


def test_plan_rebuild_schedules_dependents_one_wave_after_last_affected_dependency(
    frame,
):
    rng, vulnerable = random.Random(4), {3, 11}
    deps = {name: rng.sample(range(name // 2), min(name // 2, 2)) for name in range(60)}
    for a, b in [(3, 9), (20, 31), (5, 5)]:
        deps[a], deps[b] = [*deps[a], b], [*deps[b], a]
    hops = shortest_hop_counts([(name, dep) for name in deps for dep in deps[name]]) | {
        (v, v): 0 for v in deps
    }
    min_hops = {
        v: min(distances)
        for v in deps
        if (
            distances := [
                hops[v, target] for target in vulnerable if (v, target) in hops
            ]
        )
    }
    components = {
        v: min(u for u in min_hops if (u, v) in hops and (v, u) in hops)
        for v in min_hops
    }

    @cache
    def compute_wave(component: int) -> int:
        dep_components = {
            components[u]
            for v in components
            if components[v] == component
            for u in deps[v]
            if u in components
        }
        return max(
            (compute_wave(dep) + 1 for dep in dep_components - {component}), default=0
        )

    registry = frame(
        "package_name int, kind string, dependencies array<int>, severities array<int>",
        [
            (name, "package", deps[name], [9 if name in vulnerable else 8])
            for name in deps
        ],
    )
    expected = [
        (
            name,
            "package",
            min_hops[name],
            components[name],
            compute_wave(components[name]),
        )
        for name in min_hops
    ]
    assert rows(plan_rebuild(registry, least_severity=9)) == sorted_null_safe(expected)
    assert (
        components[9] == components[3]
        and any(row[4] > 1 for row in expected)
        and len(expected) < len(deps)
    )


def test_longest_paths_converge_quickly_on_long_chain(spark, monkeypatch):
    length = 500
    calls = []
    original_lengthen = condensation._lengthen
    monkeypatch.setattr(
        condensation,
        "_lengthen",
        lambda *args: calls.append(1) or original_lengthen(*args),
    )
    result = condensation._longest_paths(
        spark.range(length).selectExpr("id + 1 AS src", "id AS dst")
    )
    assert (
        rows(result, "id", "hops")
        == sorted_null_safe((n, n) for n in range(1, length + 1))
        and len(calls) <= 10
    )


def test_distances_to_nearest_target(frame):
    pairs = random_pairs(3, 60, 90)
    targets = [4, 4, 17, 99]
    expected = dict.fromkeys(targets, 0)
    for (start, end), hops in shortest_hop_counts(pairs).items():
        if end in targets and hops <= 3:
            expected[start] = min(hops, expected.get(start, hops))
    result = distances_to(
        frame("id int", [(target,) for target in [*targets, None]]),
        frame(EDGES_SCHEMA, pairs),
        3,
    )
    assert rows(result) == sorted_null_safe(expected.items()) and 3 in expected.values()
