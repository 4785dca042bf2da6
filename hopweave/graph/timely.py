"""Temporal reachability at any depth, using one row per vertex instead of one per path.

A temporal path follows edges (`src`, `dst`, `time`) with strictly increasing times; edges with a null in any of these
columns are ignored. Any edge that can follow an arrival at a vertex can also follow an earlier arrival, so one time
per vertex is sufficient state (Wu et al., "Path Problems in Temporal Graphs", 2014). The adjacency structure is built
once, and each iteration expands only the vertices whose time has just improved.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from hopweave.graph.adjacency import Adjacency
from hopweave.graph.levels import hop_range
from hopweave.graph.model import orient_edges
from hopweave.operators.dedup import union_all
from hopweave.operators.joins import skew_join
from hopweave.plans.staging import materialise_with_metric, stage

_ROUTE_COLUMNS = ["src", "dst", "time"]


def earliest_arrivals(
    sources: DataFrame, edges: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Return each vertex (`id`) reachable from any source (`id`) by a temporal path of up to `max_hops` edges.

    `hops` is the shortest path length and `arrived_at` is the earliest arrival time, which may come from a longer
    path. Sources have 0 hops and a null time.
    """
    return _propagate_time_bounds(
        sources, edges, max_hops, "min", ">"
    ).withColumnRenamed("bound", "arrived_at")


def latest_departures(
    targets: DataFrame, edges: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Return each vertex (`id`) that can reach any target (`id`) by a temporal path of up to `max_hops` edges.

    `hops` is the shortest path length and `leave_by` is the latest departure time. Targets have 0 hops and a null
    time.
    """
    return _propagate_time_bounds(
        targets, orient_edges(edges, "in"), max_hops, "max", "<"
    ).withColumnRenamed("bound", "leave_by")


def edges_after(edges: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the edges that start or extend a temporal path, given the `earliest_arrivals` from its sources."""
    return _filter_by_time_bounds(
        edges, arrivals.select("id", "arrived_at"), "src", ">"
    )


def edges_before(edges: DataFrame, departures: DataFrame) -> DataFrame:
    """Return the edges that end at a target or arrive in time to reach one, given the `latest_departures`."""
    return _filter_by_time_bounds(
        edges, departures.select("id", "leave_by"), "dst", "<"
    )


def edges_between(
    sources: DataFrame, edges: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the edges on any temporal path from a source to a target. Paths may revisit vertices."""
    edges = stage(edges)
    reachable_edges = stage(edges_after(edges, earliest_arrivals(sources, edges)))
    return edges_before(reachable_edges, latest_departures(targets, reachable_edges))


def _propagate_time_bounds(
    sources: DataFrame,
    edges: DataFrame,
    max_hops: int | None,
    agg_func: str,
    comparison: str,
) -> DataFrame:
    """Compute each vertex's `bound`: `agg_func` over incoming edge times that pass `comparison` with the src bound."""
    adjacency = Adjacency.of(
        edges.select(*_ROUTE_COLUMNS).where("time IS NOT NULL AND src != dst")
    )
    initial_columns = {
        "hops": lit(0),
        "bound": lit(None).cast(edges.schema["time"].dataType),
        "changed": lit(True),
    }
    state, changed_count = materialise_with_metric(
        stage,
        sources.select("id").dropna().distinct().withColumns(initial_columns),
        count("*"),
    )
    aggregates = [
        expr("min(hops) AS hops"),
        expr(f"if(min(hops) > 0, {agg_func}(bound), NULL) AS bound"),
        expr(
            f"min(hops) > 0 AND {agg_func}(bound) IS DISTINCT FROM {agg_func}(before) AS changed"
        ),
    ]
    for hops in hop_range(max_hops):
        if not changed_count:
            break
        traversed = adjacency.follow_uncrowded(state.where("changed"), col("id")).where(
            f"hops = 0 OR time {comparison} bound"
        )
        candidates = traversed.selectExpr(
            "dst AS id", f"{hops} AS hops", "time AS bound"
        )
        combined = union_all(
            [state.selectExpr("id", "hops", "bound", "bound AS before"), candidates]
        )
        state, changed_count = materialise_with_metric(
            stage, combined.groupBy("id").agg(*aggregates), count_if("changed")
        )
    return state.drop("changed")


def _filter_by_time_bounds(
    edges: DataFrame, bounds: DataFrame, endpoint: str, comparison: str
) -> DataFrame:
    join_condition = expr(
        f"{endpoint} = _vertex AND (_bound IS NULL OR time {comparison} _bound)"
    )
    return skew_join(
        edges.dropna(subset=_ROUTE_COLUMNS),
        bounds.toDF("_vertex", "_bound"),
        join_condition,
        "left_semi",
    )
