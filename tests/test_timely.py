"""Compare temporal reachability with brute-force path enumeration."""

import random

import pytest
from pyspark.sql.functions import count

from hopweave.graph import levels
from hopweave.graph.paths import temporal_paths
from hopweave.graph.timely import earliest_arrivals, edges_between, latest_departures
from tests.helpers import sorted_null_safe, most_rows_made, rows

EDGES_SCHEMA = "src int, dst int, time int"
STARTS, TARGETS = [0, 1, 99], [2, 3]

_chance = random.Random(5)
TEMPORAL_EDGES = [
    (_chance.randrange(30), _chance.randrange(30), _chance.randrange(5))
    for _ in range(130)
]
TEMPORAL_EDGES += [*TEMPORAL_EDGES[:20], (0, 0, 1), (2, 2, 4)]
EDGES_WITH_NULLS = [(0, 2, None), (0, None, 1), (None, 2, 3)]


def all_routes(max_hops: int | None = None) -> list[list[tuple]]:
    paths, frontier = [], [[edge] for edge in TEMPORAL_EDGES]
    while frontier and len(frontier[0]) <= (max_hops or len(TEMPORAL_EDGES)):
        paths += frontier
        frontier = [
            [*path, e]
            for path in frontier
            for e in TEMPORAL_EDGES
            if e[0] == path[-1][1] and e[2] > path[-1][2]
        ]
    return paths


def best_per_vertex(
    origins: list[int], candidates: list[tuple], time_agg
) -> list[tuple]:
    """Reduce (vertex, hops, time) candidates to the minimum hops and aggregated time per vertex.

    Origins get zero hops and a null time.
    """
    by_vertex = {
        vertex: [c for c in candidates if c[0] == vertex]
        for vertex, *_ in candidates
        if vertex not in origins
    }
    reached = [
        (vertex, min(c[1] for c in group), time_agg(c[2] for c in group))
        for vertex, group in by_vertex.items()
    ]
    return sorted_null_safe([*reached, *[(origin, 0, None) for origin in origins]])


@pytest.fixture
def vertices(frame):
    return lambda ids: frame("id int", [(vertex,) for vertex in [*ids, *ids[:1], None]])


def test_earliest_arrivals_without_hop_limit(frame, vertices):
    candidates = [
        (path[-1][1], len(path), path[-1][2])
        for path in all_routes()
        if path[0][0] in STARTS
    ]
    expected = best_per_vertex(STARTS, candidates, min)
    assert (
        rows(
            earliest_arrivals(
                vertices(STARTS), frame(EDGES_SCHEMA, TEMPORAL_EDGES + EDGES_WITH_NULLS)
            )
        )
        == expected
    )
    assert any(
        row not in candidates for row in expected if row[1]
    ), "some earliest route should not be a shortest one"


def test_latest_departures_with_hop_limit(frame, vertices):
    candidates = [
        (path[0][0], len(path), path[0][2])
        for path in all_routes(2)
        if path[-1][1] in TARGETS
    ]
    result_df = latest_departures(
        vertices(TARGETS),
        frame(EDGES_SCHEMA, TEMPORAL_EDGES + EDGES_WITH_NULLS),
        max_hops=2,
    )
    assert rows(result_df) == best_per_vertex(TARGETS, candidates, max)


def test_edges_between_matches_brute_force(frame, vertices):
    path_edges = {
        edge
        for path in all_routes()
        if path[0][0] in STARTS and path[-1][1] in TARGETS
        for edge in path
    }
    result_df = edges_between(
        vertices(STARTS),
        frame(EDGES_SCHEMA, TEMPORAL_EDGES + EDGES_WITH_NULLS),
        vertices(TARGETS),
    )
    assert (
        rows(result_df)
        == sorted_null_safe(edge for edge in TEMPORAL_EDGES if edge in path_edges)
        and len(path_edges) > 3
    )


def test_earliest_arrivals_handles_empty_inputs(frame, vertices):
    assert rows(earliest_arrivals(vertices([1]), frame(EDGES_SCHEMA))) == [(1, 0, None)]
    assert (
        rows(earliest_arrivals(vertices([]), frame(EDGES_SCHEMA, TEMPORAL_EDGES))) == []
    )


def test_earliest_arrivals_avoids_join_explosion_at_hub(spark):
    degree = 60_000
    edges_expr = f"stack(3, -1L, id, 0L, id, -2L, id + {degree // 2}, -2L, id + {degree}, id) AS (src, dst, time)"
    with most_rows_made(spark) as get_peak_rows:
        result_df = earliest_arrivals(
            spark.range(-1, 0), spark.range(degree).selectExpr(edges_expr)
        )
        counts_by_hops = rows(result_df.groupBy("hops").agg(count("*")))
    assert (
        counts_by_hops == [(0, 1), (1, degree), (2, 1), (3, degree // 2 - 1)]
        and get_peak_rows() <= 3 * degree
    )


def test_temporal_paths_prunes_paths_that_cannot_reach_target_in_time(
    frame, vertices, monkeypatch
):
    # Ten intermediate vertices have an edge to the target at time 5, but only the first is reached before then.
    edges = [edge for via in range(1, 11) for edge in ((0, via, via + 3), (via, 20, 5))]
    staged_dfs, original_stage = [], levels.stage
    monkeypatch.setattr(
        levels,
        "stage",
        lambda df: staged_dfs.append(original_stage(df)) or staged_dfs[-1],
    )
    result_df = temporal_paths(
        vertices([0]), frame(EDGES_SCHEMA, edges), 2, targets=vertices([20])
    )
    assert rows(result_df, "vertices", "arrived_at") == [([0, 1, 20], 5)]
    partial_paths = [
        path
        for df in staged_dfs
        if "vertices" in df.columns
        for (path,) in rows(df, "vertices")
    ]
    assert partial_paths == [[0], [0, 1]]
