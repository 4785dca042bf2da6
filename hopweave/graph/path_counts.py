"""Count paths without enumerating them.

The operators return `end`, `hops` and a positive `paths` count.
"""

from dataclasses import replace
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, struct
from pyspark.sql.types import ArrayType

from hopweave.graph.adjacency import Adjacency
from hopweave.graph.distances import SearchSpace
from hopweave.graph.levels import Level, hop_range
from hopweave.graph.model import orient_edges
from hopweave.graph.reach_sets import ReachSets
from hopweave.graph.strong_components import edges_on_cycles
from hopweave.operators.dedup import union_all
from hopweave.operators.joins import skew_join
from hopweave.plans.concurrency import run_concurrently
from hopweave.plans.staging import stage


def count_simple_paths(
    starts: DataFrame, edges: DataFrame, max_hops: int, targets: DataFrame | None = None
) -> DataFrame:
    """Count the paths of 1 to `max_hops` directed edges with no repeated vertex, per `start`.

    A vertex can repeat only if it is on a short cycle and the path stays in its strongly connected component. Each
    path tracks only those vertices, and paths with the same visited set are aggregated into one row. When cycles are
    rare, a level has about one row per start and end, regardless of the path count. With `targets`, only paths to its
    `id`s are counted, and paths that can no longer reach a target are pruned.
    """
    arcs = stage(_merge_parallel_edges(edges.where("src != dst")))
    setup_tasks = partial(_find_short_cycle_vertices, arcs, max_hops), partial(
        SearchSpace.of, arcs, max_hops, targets
    )
    cycle_vertices, space = run_concurrently(arcs.sparkSession, call, setup_tasks)
    space = replace(
        space,
        edges=skew_join(space.edges, cycle_vertices, expr("dst = cyclic.id"), "left"),
    )
    frontier = starts.join(cycle_vertices, expr("id = cyclic.id"), "left").selectExpr(
        "id AS start",
        "id AS end",
        "0 AS hops",
        "array_compact(array(cyclic)) AS visited",
        "1L AS paths",
    )
    visited_sql = """CASE
        WHEN cyclic IS NULL THEN visited
        WHEN cyclic.component = get(visited, 0).component THEN sort_array(array_append(visited, cyclic))
        ELSE array(cyclic) END"""
    levels, frontier = [], space.viable(frontier)
    for hop in hop_range(max_hops):
        level = Level.of(frontier)
        levels.append(level)
        candidates = level.extend(space.steps(hop)).where(
            "NOT array_contains(visited.id, end)"
        )
        extended = candidates.selectExpr(
            "start",
            "end",
            "hops + 1 AS hops",
            f"{visited_sql} AS visited",
            "paths * parallel AS paths",
        )
        frontier = extended.groupBy("start", "end", "hops", "visited").agg(
            F.sum("paths").alias("paths")
        )
    return space.arrived(_sum_path_counts(levels, frontier, "start", "end"))


def count_trails(starts: DataFrame, edges: DataFrame, max_hops: int) -> DataFrame:
    """Count the paths of 1 to `max_hops` directed edges with no repeated edge, summed over all start vertices.

    Parallel edges merge into one arc with a multiplicity, and paths are aggregated by the history that can still
    affect later hops. Before the last hop, that is only the used arcs leaving the current vertex. For up to three
    hops, the work per start vertex is therefore linear in the number of arcs, regardless of the path count.
    """
    arcs = Adjacency.of(_merge_parallel_edges(edges)).transform(
        lambda df: df.withColumn("arc", struct("src", "dst"))
    )
    empty_arcs = array().cast(ArrayType(arcs.edges().schema["arc"].dataType))
    frontier = starts.selectExpr("id AS end", "0 AS hops", "1L AS paths").withColumn(
        "used", empty_arcs
    )

    levels = []
    for remaining_hops in reversed(range(max_hops)):
        level = Level.of(frontier)
        levels.append(level)
        history_filter = {0: "false", 1: "earlier.src = end"}.get(
            remaining_hops, "true"
        )
        extended = level.extend(arcs).selectExpr(
            "end",
            "hops + 1 AS hops",
            "paths * (parallel - size(used) + size(array_remove(used, arc))) AS paths",
            f"filter(array_append(used, arc), earlier -> {history_filter}) AS used",
        )
        frontier = (
            extended.where("paths > 0")
            .groupBy("end", "hops", "used")
            .agg(F.sum("paths").alias("paths"))
        )
    return _sum_path_counts(levels, frontier, "end")


def count_non_backtracking_walks(
    starts: DataFrame, edges: DataFrame, max_hops: int
) -> DataFrame:
    """Count the non-backtracking walks of 1 to `max_hops` undirected edges, summed over all start vertices.

    If no cycle is shorter than `max_hops`, these are exactly the paths with no repeated edge. A vertex's count is the
    sum of its neighbours' counts minus the backtracking walks, which are derived from the counts two levels earlier.
    Each level therefore holds one count per vertex. `edges` must list each edge once and have no self-loops.
    """
    adjacency = Adjacency.of(orient_edges(edges.select("src", "dst"), "both"))

    levels = [
        Level.of(starts.groupBy(expr("id AS end")).agg(count("*").alias("paths")))
    ]
    for hops in range(1, max_hops + 1):
        terms = [
            adjacency.follow_uncrowded(levels[-1].frame, col("end")).selectExpr(
                "dst AS end", "paths"
            )
        ]
        if hops >= 2:
            terms.append(
                adjacency.follow_uncrowded(levels[-2].frame, col("end")).selectExpr(
                    "end", "-paths AS paths"
                )
            )
        if hops >= 3:
            # Correct the over-subtraction: walks that leave by their incoming edge were never counted.
            terms.append(levels[-2].frame)
        walks = union_all(terms)
        levels.append(
            Level.of(
                walks.groupBy("end")
                .agg(F.sum("paths").alias("paths"))
                .where("paths > 0")
            )
        )
    return union_all(
        level.frame.selectExpr("end", f"{hops} AS hops", "paths")
        for hops, level in enumerate(levels)
        if hops
    )


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.select("src", "dst")
        .dropna()
        .groupBy("src", "dst")
        .agg(count("*").alias("parallel"))
    )


def _find_short_cycle_vertices(arcs: DataFrame, length: int) -> DataFrame:
    """Return a `cyclic` struct of `component` and `id` for each vertex on a cycle of up to `length` edges."""
    cycle_edges = stage(edges_on_cycles(arcs))
    members = cycle_edges.selectExpr("src AS id", "component").distinct()
    short_cycles = ReachSets.of(
        members.select("id"), cycle_edges, max(length, 1)
    ).cycles()
    return stage(
        members.join(short_cycles, "id").selectExpr("struct(component, id) AS cyclic")
    )


def _sum_path_counts(
    levels: list[Level], last_frontier: DataFrame, *endpoint_cols: str
) -> DataFrame:
    path_counts = union_all([*(level.frame for level in levels), last_frontier]).where(
        "hops > 0"
    )
    return path_counts.groupBy(*endpoint_cols, "hops").agg(
        F.sum("paths").alias("paths")
    )
