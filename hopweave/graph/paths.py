"""Variable-length paths and reachability, one join per hop.

The operators take plain DataFrames. `starts` has the vertex `id`; its other columns are passed through and identify
separate searches. `edges` has `src` and `dst`: filter it first to apply a predicate to every edge, and use
`orient_edges` to traverse backwards or both ways. The edges are partitioned once, so a hop shuffles only the paths,
and each level is materialised before the next is built. With `targets`, only results ending at one of its `id`s are
returned, and a backward distance index prunes vertices that can't reach a target within the hop limit.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count_if, expr, lit, struct
from pyspark.sql.types import ArrayType

from hopweave.functions.elements import is_simple_path
from hopweave.graph.adjacency import Adjacency
from hopweave.graph.distances import SearchSpace
from hopweave.graph.levels import Level, hop_range
from hopweave.graph.timely import edges_before, latest_departures
from hopweave.operators.dedup import number_duplicates, union_all
from hopweave.operators.joins import skew_join
from hopweave.plans.staging import checkpoint, materialise_with_metric, stage

_MAX_TIMESTAMPS_PER_ROW = 1_000
_UNVISITED_ENDPOINT_PAIR_SQL = """NOT array_contains(
    arrays_zip(slice(vertices, 1, hops), slice(vertices, 2, hops)), named_struct('0', vertices[hops], '1', end))"""


def with_edge_identity(edges: DataFrame) -> DataFrame:
    """Return `src`, `dst` and an `edge` struct that uniquely identifies each edge, even among duplicate rows."""
    return number_duplicates(edges, "copy").select(
        "src", "dst", struct(*edges.columns, "copy").alias("edge")
    )


def paths(
    starts: DataFrame,
    edges: DataFrame,
    max_hops: int | None,
    min_hops: int = 1,
    unique: Literal["vertex", "edge"] | None = "vertex",
    targets: DataFrame | None = None,
) -> DataFrame:
    """Return one row per path of `min_hops` to `max_hops` edges: `start`, `end`, `hops` and a `vertices` array.

    `unique` sets which elements may not repeat; if `max_hops` is None, the search runs until no path can be extended.
    An `edge` column, if present, identifies edges and is collected into an `edges` array. Otherwise edges are
    identified by their endpoints; use `with_edge_identity` to distinguish parallel edges.
    """
    if max_hops is None and unique is None:
        raise ValueError("paths that may repeat need a hop limit")
    frontier = _initial_frontier(starts).withColumn("vertices", array("start"))
    updates = {
        "hops": expr("hops + 1"),
        "vertices": expr("array_append(vertices, end)"),
    }
    uniqueness_filters = {
        "vertex": "NOT array_contains(vertices, end)",
        "edge": _UNVISITED_ENDPOINT_PAIR_SQL,
        None: "true",
    }
    if "edge" in edges.columns:
        frontier = frontier.withColumn(
            "edges", array().cast(ArrayType(edges.schema["edge"].dataType))
        )
        updates["edges"] = expr("array_append(edges, edge)")
        uniqueness_filters["edge"] = "NOT array_contains(edges, edge)"

    def expand_level(level: Level, adjacency: Adjacency) -> DataFrame:
        return (
            level.extend(adjacency)
            .where(uniqueness_filters[unique])
            .withColumns(updates)
            .select(*frontier.columns)
        )

    edge_list = edges.select(
        *[name for name in ("src", "dst", "edge") if name in edges.columns]
    )
    return _expand_levels(
        frontier, SearchSpace.of(edge_list, max_hops, targets), expand_level
    ).where(f"hops >= {min_hops}")


def temporal_paths(
    starts: DataFrame,
    edges: DataFrame,
    max_hops: int | None,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Return one row per sequence of distinct vertices that can be traversed with strictly increasing edge `time`.

    Columns are those of `paths` plus `arrived_at`, the earliest possible time of the last edge. Only the earliest
    valid parallel edge is kept, which is safe because any edge that can follow a later one can also follow it.
    With `targets`, edges too late to reach a target are pruned. If only the endpoints are needed, use `timely`.
    """
    if targets is not None:
        edges = stage(edges.select("src", "dst", "time"))
        targets = stage(targets.select("id"))
        edges = edges_before(
            edges, latest_departures(targets, edges, max_hops and max_hops - 1)
        )
    null_time = lit(None).cast(edges.schema["time"].dataType)
    frontier = _initial_frontier(starts.distinct()).withColumns(
        {"vertices": array("start"), "arrived_at": null_time}
    )
    path_keys = [name for name in frontier.columns if name != "arrived_at"]
    earliest_time = expr(
        "array_min(filter(times, time -> hops = 0 OR time > arrived_at))"
    )

    def expand_level(level: Level, adjacency: Adjacency) -> DataFrame:
        candidates = level.extend(adjacency).where(
            "NOT array_contains(vertices, end) AND (hops = 0 OR latest > arrived_at)"
        )
        updates = {
            "time": earliest_time,
            "hops": expr("hops + 1"),
            "vertices": expr("array_append(vertices, end)"),
        }
        return (
            candidates.withColumns(updates)
            .groupBy(*path_keys)
            .agg(F.min("time").alias("arrived_at"))
        )

    return _expand_levels(
        frontier,
        SearchSpace.of(_collect_edge_times(edges), max_hops, targets),
        expand_level,
    ).where("hops >= 1")


def _collect_edge_times(edges: DataFrame) -> DataFrame:
    """Collect the timestamps of parallel edges into a `times` array, so a path joins to each neighbour once.

    Vertex pairs with very many edges are salted across several rows.
    """
    timed_edges = checkpoint(
        edges.select("src", "dst", "time").where("time IS NOT NULL AND src != dst")
    )
    skewed_pairs = (
        timed_edges.groupBy("src", "dst")
        .count()
        .where(f"count > {_MAX_TIMESTAMPS_PER_ROW}")
    )
    salt = expr(
        f"pmod(xxhash64(time), count div {_MAX_TIMESTAMPS_PER_ROW} + 1) AS part"
    )
    grouped = skew_join(timed_edges, skewed_pairs, ["src", "dst"], "left").groupBy(
        "src", "dst", salt
    )
    return grouped.agg(
        collect_set("time").alias("times"), F.max("time").alias("latest")
    ).drop("part")


def reach(
    starts: DataFrame,
    edges: DataFrame,
    max_hops: int | None,
    include_start: bool = False,
    with_path: bool = False,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Return one row per reachable (`start`, `end`) pair, with the shortest path length as `hops`.

    Prefer this to `paths` when only the endpoints are needed: a vertex is expanded once per start, however many paths
    lead to it. Without `include_start`, a start vertex reaches itself only through a cycle. If `starts` has a `start`
    column, vertices with the same value form one multi-source search. `with_path` adds `vertices`, the
    lexicographically smallest shortest path. To only count the pairs, use `reach_sets.ReachSets`.
    """
    space = SearchSpace.of(edges.select("src", "dst").distinct(), max_hops, targets)
    frontier = _initial_frontier(starts.distinct())
    search_keys = [name for name in frontier.columns if name != "hops"]
    shortest_aggs = [F.min("hops").alias("hops")]
    updates = {"hops": expr("hops + 1")}
    if with_path:
        frontier = frontier.withColumn("vertices", array("end"))
        shortest_aggs.append(expr("min(struct(hops, vertices)).vertices AS vertices"))
        updates["vertices"] = expr("array_append(vertices, end)")

    level = Level.of(space.viable(frontier))
    visited = [level.frame if include_start else level.frame.limit(0)]
    for hops in hop_range(max_hops):
        if level.rows == 0:
            break
        candidates = level.extend(space.steps(hops)).withColumns(updates)
        level = Level.of(
            union_all([*visited, candidates])
            .groupBy(*search_keys)
            .agg(*shortest_aggs)
            .where(f"hops = {hops}")
        )
        visited.append(level.frame)
    return space.arrived(union_all(visited))


def descendant_paths(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute `paths` without a hop limit, for graphs in which each vertex has at most one incoming edge.

    Paths between two vertices are then unique, so each join can double the path length: a depth of d takes about
    log2(d) joins instead of d. Paths are built only among the descendants of the start vertices.
    """
    passthrough_cols = [name for name in starts.columns if name != "id"]
    frontier = _initial_frontier(starts).withColumns(
        {"vertices": array("start"), "from_start": lit(True)}
    )
    start_paths = [checkpoint(frontier)]
    # A jump is a path from any vertex whose length equals the current stride.
    jumps = _find_descendant_edges(
        start_paths[0].select("start").distinct(), edges
    ).selectExpr(
        "src AS start",
        "dst AS end",
        "1 AS hops",
        "array(src, dst) AS vertices",
        "false AS from_start",
    )
    new_path_count = 1
    while new_path_count:
        suffixes = jumps.selectExpr(
            "start AS end", "end AS next_end", "slice(vertices, 2, hops) AS more"
        )
        extended = skew_join(
            union_all([*start_paths, jumps]), suffixes, "end"
        ).selectExpr(
            *passthrough_cols,
            "start",
            "next_end AS end",
            "hops + size(more) AS hops",
            "vertices || more AS vertices",
            "from_start",
        )
        new_paths, new_path_count = materialise_with_metric(
            stage, extended.where(is_simple_path("vertices")), count_if("from_start")
        )
        start_paths.append(new_paths.where("from_start"))
        jumps = new_paths.where("NOT from_start")
    return union_all(start_paths[1:]).drop("from_start")


def _find_descendant_edges(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the edges into the descendants of any `start`, assuming each vertex has at most one incoming edge.

    Uses pointer jumping: each vertex's ancestor pointer doubles its distance per iteration until it passes a start
    vertex or the root. If an iteration finds no new descendants, there are no deeper ones.
    """
    pointers = skew_join(edges.where("src != dst"), starts, expr("src = start"), "left")
    pointers = stage(
        pointers.selectExpr(
            "src", "dst", "src AS ancestor", "start IS NOT NULL AS below"
        )
    )
    descendants = [pointers.where("below")]
    new_descendant_count = 1
    while new_descendant_count:
        pending = pointers.where("NOT below")
        ancestors = union_all([*descendants, pending]).selectExpr(
            "dst AS ancestor", "ancestor AS further", "below AS passes"
        )
        joined = skew_join(pending, ancestors, "ancestor")
        next_pointers = joined.selectExpr(
            "src", "dst", "further AS ancestor", "passes AS below"
        )
        pointers, new_descendant_count = materialise_with_metric(
            stage, next_pointers, count_if("below")
        )
        descendants.append(pointers.where("below"))
    return union_all(descendants).select("src", "dst")


def _initial_frontier(starts: DataFrame) -> DataFrame:
    with_start = (
        starts if "start" in starts.columns else starts.withColumn("start", col("id"))
    )
    return (
        with_start.where("id IS NOT NULL")
        .withColumnRenamed("id", "end")
        .withColumn("hops", lit(0))
    )


def _expand_levels(
    frontier: DataFrame,
    space: SearchSpace,
    expand_level: Callable[[Level, Adjacency], DataFrame],
) -> DataFrame:
    """Expand the frontier hop by hop and union the levels. The last level is the largest, so it stays lazy."""
    level = Level.of(space.viable(frontier))
    levels = [level.frame]
    for hops in hop_range(space.max_hops):
        if level.rows == 0:
            break
        extended = expand_level(level, space.steps(hops))
        if hops == space.max_hops:
            levels.append(extended)
        else:
            level = Level.of(extended)
            levels.append(level.frame)
    return space.arrived(union_all(levels))
