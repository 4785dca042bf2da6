"""Multi-source weighted shortest paths and per-edge detour costs.

Each vertex stores its lowest known cost and its predecessor. The edges are bucketed once, and each iteration relaxes
only the outgoing edges of vertices that just improved (Bellman, 1958; Moore, 1959), so no iteration carries full paths.
The result is an index of exact costs, used to reconstruct paths and compute detour costs.

Edges have `src`, `dst` and a non-negative integer `cost`, so sums and ties are exact. Edges with a null in any of these
columns are ignored, and parallel edges are deduplicated to the cheapest.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct
from pyspark.sql.types import IntegralType

from hopweave.graph.adjacency import Adjacency
from hopweave.graph.model import orient_edges
from hopweave.operators.dedup import union_all
from hopweave.operators.joins import skew_join
from hopweave.plans.staging import materialise_with_metric, stage

# Candidates are compared in this column order. On a tie, the vertex keeps its current state and stays unchanged.
_CANDIDATE_COLUMNS = ["cost", "hops", "start", "previous", "changed"]
_VALIDATED_COST_SQL = "if(min(cost) < 0, raise_error('edge costs must not be negative'), bigint(min(cost))) AS toll"


class CostIndex(NamedTuple):
    """Shortest-path index: `arrivals` has one row per reachable vertex, and `edges` has each edge's cost as `toll`.

    Each `arrivals` row has the vertex `id` and the `cost`, `hops`, `start` and `previous` vertex of its shortest path.
    Ties are broken in that order. A start vertex is its own predecessor.
    """

    arrivals: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, sources: DataFrame, edges: DataFrame) -> "CostIndex":
        """Run multi-source Bellman-Ford from the `id`s in `sources`, one iteration per hop of the longest best path."""
        if not isinstance(edges.schema["cost"].dataType, IntegralType):
            raise TypeError(
                "edge costs must be whole numbers; scale and round them first"
            )
        valid_edges = edges.where("src != dst AND cost IS NOT NULL")
        adjacency = Adjacency.of(
            valid_edges.groupBy("src", "dst").agg(expr(_VALIDATED_COST_SQL))
        )
        initial = (
            sources.select("id")
            .dropna()
            .distinct()
            .selectExpr("id", "0L", "0", "id", "id", "true")
        )
        state, changed_count = materialise_with_metric(
            stage, initial.toDF("id", *_CANDIDATE_COLUMNS), count("*")
        )
        while changed_count:
            state, changed_count = materialise_with_metric(
                stage, _relax_edges(state, adjacency), count_if("changed")
            )
        return cls(state.drop("changed"), adjacency.edges())

    def routes(self) -> DataFrame:
        """Reconstruct each vertex's shortest path (`start`, `end`, `cost`, `hops`, `vertices`) by path doubling."""
        last_edges = self.arrivals.selectExpr(
            "start",
            "id AS end",
            "cost",
            "hops",
            "array_distinct(array(previous, id)) AS vertices",
        )
        routes, max_hops = materialise_with_metric(stage, last_edges, F.max("hops"))
        for _ in range(((max_hops or 1) - 1).bit_length()):
            prefixes = routes.selectExpr("end AS joint", "vertices AS before")
            joined = skew_join(routes, prefixes, expr("vertices[0] = joint"))
            doubled = joined.withColumn(
                "vertices", expr("before || slice(vertices, 2, hops)")
            )
            routes = stage(doubled.select(*routes.columns))
        return routes

    def detours(self, targets: DataFrame) -> DataFrame:
        """Return `src`, `dst`, `cost`, nearest `start` and `detour` per edge on a walk from a start to a target `id`.

        `detour` is the minimum extra cost of such a walk over its target's shortest path. It is 0 on all shortest
        paths, and the edges within a given bound cover all paths within that bound. Those paths grow exponentially in
        number and are never enumerated: each edge's reduced cost comes from the index, and one reverse search sums them.
        """
        with_src = skew_join(
            self.edges,
            self.arrivals.selectExpr("id AS src", "cost AS before", "start"),
            "src",
        )
        with_costs = skew_join(
            with_src, self.arrivals.selectExpr("id AS dst", "cost AS after"), "dst"
        )
        reduced_costs = stage(
            with_costs.selectExpr(
                "src", "dst", "toll", "start", "before + toll - after AS cost"
            )
        )
        to_target = CostIndex.of(
            targets, orient_edges(reduced_costs, "in")
        ).arrivals.selectExpr("id AS dst", "cost AS rest")
        joined = skew_join(reduced_costs, to_target, "dst")
        return joined.selectExpr(
            "src", "dst", "toll AS cost", "start", "cost + rest AS detour"
        )


def _relax_edges(state: DataFrame, adjacency: Adjacency) -> DataFrame:
    joined = adjacency.follow_uncrowded(state.where("changed"), col("id"))
    candidates = joined.selectExpr(
        "dst", "cost + toll", "hops + 1", "start", "src", "true"
    ).toDF("id", *_CANDIDATE_COLUMNS)
    combined = union_all([state.withColumn("changed", lit(False)), candidates])
    return (
        combined.groupBy("id")
        .agg(F.min(struct(*_CANDIDATE_COLUMNS)).alias("best"))
        .select("id", "best.*")
    )
