"""Tests for per-vertex triangle and square counts, checked against brute force and on a graph with two hubs."""

import random
from itertools import combinations, permutations
from math import comb

from hopweave.graph.cohesion import compute_cohesion_metrics
from tests.helpers import sorted_null_safe, most_rows_made, rows

HUB_DEGREE = 60_000


def test_cohesion_matches_brute_force_cycle_enumeration(frame):
    rng = random.Random(6)
    edges = [
        (rng.randrange(12), rng.choice([0, rng.randrange(12)])) for _ in range(70)
    ] + [(3, 12), (13, 13)]
    undirected_edges = {edge for a, b in edges if a != b for edge in ((a, b), (b, a))}

    def count_cycles(vertex: int, length: int) -> int:
        walks = (
            [vertex, *others, vertex]
            for others in permutations(set(range(14)) - {vertex}, length - 1)
        )
        return (
            sum(
                undirected_edges.issuperset(zip(walk, walk[1:], strict=False))
                for walk in walks
            )
            // 2
        )

    def compute_expected(vertex: int) -> tuple:
        neighbours = [b for a, b in undirected_edges if a == vertex]
        adjacent = [pair in undirected_edges for pair in combinations(neighbours, 2)]
        return (
            vertex,
            len(neighbours),
            count_cycles(vertex, 3),
            count_cycles(vertex, 4),
            sum(adjacent) / max(len(adjacent), 1),
        )

    metrics_df = compute_cohesion_metrics(
        frame("src int, dst int", [*edges, (None, 1), (2, None)])
    )
    assert (
        rows(metrics_df)
        == sorted_null_safe(
            compute_expected(vertex) for vertex in {a for a, _ in undirected_edges}
        )
        and count_cycles(0, 4) > 20
    )


def test_returns_no_rows_without_edges(frame):
    assert rows(compute_cohesion_metrics(frame("src string, dst string"))) == []


def test_counts_squares_between_two_hubs_without_enumerating_them(spark):
    edges = spark.range(HUB_DEGREE).selectExpr(
        "id AS src", "explode(array(-1L, -2L)) AS dst"
    )
    with most_rows_made(spark) as max_output_rows:
        actual = rows(
            compute_cohesion_metrics(edges)
            .groupBy("neighbours", "triangles", "squares")
            .count()
        )
    assert actual == sorted_null_safe(
        [(2, 0, HUB_DEGREE - 1, HUB_DEGREE), (HUB_DEGREE, 0, comb(HUB_DEGREE, 2), 2)]
    )
    assert max_output_rows() < 10 * HUB_DEGREE
