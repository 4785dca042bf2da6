"""Tests for minimum-cost routes and detours, checked against simple path enumeration and all-pairs distances."""

import random
from collections import defaultdict
from itertools import product
from math import inf

import pytest

from hopweave.graph.cheapest import CostIndex
from tests.helpers import sorted_null_safe, most_rows_made, rows

EDGES_SCHEMA = "src int, dst int, cost int"
STARTS = [0, 1, 99]
RNG = random.Random(5)
RANDOM_EDGES = [
    (RNG.randrange(12), RNG.randrange(12), RNG.choice([0, 2, 2, 3, 5]))
    for _ in range(42)
]
# Covers a chain that is cheaper than the direct edge, a tie, a zero-cost cycle, and an unreachable vertex.
CHAIN_EDGES = [
    (0, 20, 1),
    (20, 21, 1),
    (21, 22, 0),
    (22, 21, 0),
    (22, 23, 1),
    (23, 24, 1),
    (1, 24, 5),
    (30, 24, 1),
]
TIED_EDGES = [(1, 25, 4), (0, 25, 4), (0, 25, 9)]
VALID_EDGES = RANDOM_EDGES + CHAIN_EDGES + TIED_EDGES


def all_routes() -> list[tuple]:
    """Return every simple path from a start vertex that avoids the other starts, in the `CostIndex.routes` schema."""
    weights = {
        (src, dst): cost
        for src, dst, cost in sorted(VALID_EDGES, reverse=True)
        if dst not in STARTS
    }
    routes = [([start], 0) for start in STARTS]
    for path, cost in routes:
        routes += [
            ([*path, b], cost + weight)
            for (a, b), weight in weights.items()
            if a == path[-1] and b not in path
        ]
    return [(path[0], path[-1], cost, len(path) - 1, path) for path, cost in routes]


def best_routes() -> dict[int, tuple]:
    routes_desc = sorted(
        all_routes(),
        key=lambda route: (route[2], route[3], route[0], route[4][::-1]),
        reverse=True,
    )
    return {route[1]: route for route in routes_desc}


@pytest.fixture(scope="module")
def index(frame):
    starts_df = frame("id int", [(start,) for start in [*STARTS, 0, None]])
    return CostIndex.of(
        starts_df,
        frame(
            EDGES_SCHEMA,
            [
                *VALID_EDGES,
                *VALID_EDGES[:5],
                (0, 30, None),
                (None, 30, 1),
                (0, None, 1),
            ],
        ),
    )


def test_returns_cheapest_route_per_vertex(index):
    assert rows(index.routes()) == sorted_null_safe(best_routes().values())
    assert best_routes()[24][3] == 5 and 30 not in best_routes()


def test_edge_detour_matches_best_walk_through_edge(frame, index):
    targets = [3, 7, 7, 23, 25, 30, None]
    best = best_routes()
    weights = {
        (src, dst): cost
        for src, dst, cost in sorted(VALID_EDGES, reverse=True)
        if src != dst
    }
    dist = defaultdict(lambda: inf, weights | {(vertex, vertex): 0 for vertex in best})
    for via, src, dst in product(best, repeat=3):
        dist[src, dst] = min(dist[src, dst], dist[src, via] + dist[via, dst])
    residual_costs = {
        vertex: min(dist[vertex, end] - best[end][2] for end in best if end in targets)
        for vertex in best
    }
    detours = [
        (a, b, weight, best[a][0], best[a][2] + weight + residual_costs[b])
        for (a, b), weight in weights.items()
        if a in best
    ]
    actual = rows(index.detours(frame("id int", [(target,) for target in targets])))
    assert actual == sorted_null_safe(row for row in detours if row[4] < inf)
    assert len(actual) < len(detours) and len({row[4] for row in actual}) > 3


def test_paths_through_hub_do_not_cause_row_explosion(spark):
    """The graph has 20,000 paths from the start vertex to the hub and 20,000 edges leaving the hub."""
    hub_degree = 20_000
    edges_expr = (
        "stack(3, -1L, id, id, id, 0L, 1L, 0L, -1 - id, 1L) AS (src, dst, cost)"
    )
    with most_rows_made(spark) as max_output_rows:
        index = CostIndex.of(
            spark.range(-1, 0), spark.range(1, hub_degree + 1).selectExpr(edges_expr)
        )
    assert rows(
        index.arrivals.where("id < -1").groupBy("cost", "hops", "previous").count()
    ) == [(3, 3, 0, hub_degree)]
    assert max_output_rows() < 5 * hub_degree


def test_returns_no_routes_without_start_vertices(frame):
    index = CostIndex.of(frame("id int"), frame(EDGES_SCHEMA))
    assert rows(index.routes()) == rows(index.detours(frame("id int", [(1,)]))) == []


def test_rejects_non_integer_and_negative_costs(frame):
    starts_df = frame("id int", [(1,)])
    with pytest.raises(TypeError, match="whole numbers"):
        CostIndex.of(starts_df, frame("src int, dst int, cost double"))
    with pytest.raises(Exception, match="must not be negative"):
        CostIndex.of(starts_df, frame(EDGES_SCHEMA, [(1, 2, -1), (2, 1, 0)]))
