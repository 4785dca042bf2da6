"""Strongly connected components via bidirectional label propagation (Yan et al., "Pregel Algorithms for Graph
Connectivity Problems with Performance Guarantees", 2014).

Each vertex gets a random key and two labels: the minimum key it can reach (`ahead`) and the minimum key that can reach
it (`behind`). If they are equal, it shares a cycle with that vertex and is merged into it. After the labels converge,
an edge whose endpoints have different labels can't be inside a component and is removed. These phases repeat on the
remaining graph, which shrinks quickly, until no edges are left.

Propagating only along edges would take as many iterations as a cycle has edges. Each vertex therefore also keeps a
forward and a backward pointer, whose distances double every iteration (pointer jumping). A cycle of n vertices takes
about log2(n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from hopweave.graph.adjacency import Adjacency
from hopweave.graph.components import connected_components
from hopweave.graph.model import remap_endpoints
from hopweave.operators.dedup import union_all
from hopweave.operators.joins import semi_join, skew_join
from hopweave.plans.staging import materialise_with_metric, stage

# Initial iteration limit per phase. Ending a phase contracts the merged vertices and resets the pointers.
_FIRST_PHASE_ROUNDS = 10
# Keep trimming while a pass retains less than this fraction of edges, so the total cost is a few times the first pass.
_TRIM_THRESHOLD = 0.8

_BIDIRECTIONAL_EDGES_SQL = (
    "stack(2, src, dst, true, dst, src, false) AS (src, dst, forward)"
)
_MERGED_KEY_SQL = "if(ahead = behind, ahead, key)"
_MIN_AGGREGATES = [
    f"min({name}) AS {name}" for name in ("ahead", "behind", "next", "previous")
]


def strongly_connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `vertices` with a `component` column: the minimum `id` in each vertex's strongly connected component.

    Cycles may have any length. No step holds more than a few rows per vertex or edge, or collects a neighbour list.
    """
    active_edges, edge_count = _trim_edges(
        edges.where("src != dst").select("src", "dst").distinct()
    )
    # This hash is bijective on 64-bit integers, so the keys are both pseudorandom and unique.
    keys = (
        active_edges.selectExpr("src AS id")
        .distinct()
        .withColumn("key", xxhash64(monotonically_increasing_id()))
    )
    keys = stage(keys)
    active_edges = remap_endpoints(active_edges, keys)
    merges = [active_edges.limit(0)]
    carried_labels = []
    max_iterations = _FIRST_PHASE_ROUNDS
    while edge_count:
        links = Adjacency.of(active_edges.selectExpr(_BIDIRECTIONAL_EDGES_SQL))
        state = stage(_initial_state(links.edges(), carried_labels))
        for _ in range(max_iterations):
            state, changed_count = materialise_with_metric(
                stage, _spread(state, links), count_if("changed")
            )
            if not changed_count:
                break
        merges.append(
            state.where("ahead = behind").selectExpr("key AS src", "ahead AS dst")
        )

        vertex_labels = state.selectExpr(
            "key", f"struct({_MERGED_KEY_SQL} AS key, struct(ahead, behind) AS labels)"
        )
        contracted = remap_endpoints(
            links.edges().where("forward"), vertex_labels
        ).where("src.key != dst.key")
        if changed_count:
            carried_labels = [
                state.selectExpr(f"{_MERGED_KEY_SQL} AS key", "ahead", "behind")
            ]
            max_iterations = max_iterations * 3 // 2
        else:
            carried_labels = []
            contracted = contracted.where("src.labels = dst.labels")
        active_edges, edge_count = _trim_edges(
            contracted.selectExpr("src.key AS src", "dst.key AS dst").distinct()
        )
    return connected_components(
        vertices, remap_endpoints(union_all(merges), keys.select("key", "id"))
    )


def edges_on_cycles(edges: DataFrame) -> DataFrame:
    """Return the distinct edges (`src`, `dst`) that lie on a cycle, including self-loops, with their `component`."""
    distinct_edges = stage(edges.select("src", "dst").distinct())
    components = strongly_connected_components(
        distinct_edges.selectExpr("src AS id").distinct(), distinct_edges
    )
    labelled = remap_endpoints(
        distinct_edges, components.select("id", struct("id", "component"))
    )
    return labelled.where("src.component = dst.component").selectExpr(
        "src.id AS src", "dst.id AS dst", "src.component"
    )


def _trim_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop edges of source and sink vertices, which can't be on a cycle. Return the remaining edges and their count."""
    edges, edge_count = materialise_with_metric(stage, edges, count("*"))
    previous_count = float("inf")
    while 0 < edge_count < _TRIM_THRESHOLD * previous_count:
        vertex_flags = (
            edges.selectExpr(_BIDIRECTIONAL_EDGES_SQL)
            .groupBy("src")
            .agg(expr("min(forward) != max(forward) AS passable"))
        )
        internal_vertices = vertex_flags.where("passable")
        previous_count = edge_count
        trimmed = semi_join(
            semi_join(edges, "src", internal_vertices), "dst", internal_vertices, "src"
        )
        edges, edge_count = materialise_with_metric(stage, trimmed, count("*"))
    return edges, edge_count


def _initial_state(links: DataFrame, carried_labels: list[DataFrame]) -> DataFrame:
    """Initialise labels from neighbours and any unconverged phase, and pointers to the minimum-key neighbours."""
    pointers = links.selectExpr(
        "src AS key",
        "if(forward, dst, NULL) AS next",
        "if(forward, NULL, dst) AS previous",
    )
    labels = pointers.withColumns(
        {"ahead": least("key", "next"), "behind": least("key", "previous")}
    )
    state = (
        union_all([labels, *carried_labels])
        .groupBy("key")
        .agg(*map(expr, _MIN_AGGREGATES), lit(True).alias("changed"))
    )
    return state.where("next IS NOT NULL OR previous IS NOT NULL")


def _spread(state: DataFrame, links: Adjacency) -> DataFrame:
    """Run one iteration: propagate changed labels along edges and fetch labels and pointers by pointer jumping."""
    messages = links.follow_uncrowded(state.where("changed"), col("key"))
    messages = messages.selectExpr(
        "dst AS key",
        "if(forward, NULL, ahead) AS ahead",
        "if(forward, behind, NULL) AS behind",
    )
    requests = state.selectExpr(
        "key AS asker", "stack(2, next, true, previous, false) AS (key, forward)"
    )
    responses = skew_join(requests, state, "key").selectExpr(
        "asker AS key",
        *[f"if(forward, {name}, NULL) AS {name}" for name in ("ahead", "next")],
        *[f"if(forward, NULL, {name}) AS {name}" for name in ("behind", "previous")],
    )
    current = state.selectExpr(
        "key", "ahead", "behind", "ahead AS old_ahead", "behind AS old_behind"
    )
    changed_sql = (
        "min(ahead) < min(old_ahead) OR min(behind) < min(old_behind) AS changed"
    )
    return (
        union_all([current, messages, responses])
        .groupBy("key")
        .agg(*map(expr, [*_MIN_AGGREGATES, changed_sql]))
    )
