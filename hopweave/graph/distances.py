"""A distance-to-target index, used in a forward search to prune paths that can no longer reach a target."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hopweave.graph.adjacency import Adjacency
from hopweave.graph.levels import Level, hop_range
from hopweave.graph.model import orient_edges
from hopweave.operators.dedup import union_all
from hopweave.operators.joins import semi_join, skew_join
from hopweave.plans.staging import stage


def distances_to(
    targets: DataFrame, edges: DataFrame, max_hops: int | None
) -> DataFrame:
    """Return each vertex (`id`) that can reach a target within `max_hops`, with its `distance` to the nearest one.

    Runs a multi-source BFS from the targets (`id`) over reversed edges, so each vertex and edge is visited only once.
    """
    reverse_adjacency = Adjacency.of(orient_edges(edges.select("src", "dst"), "in"))
    frontier = Level.of(targets.selectExpr("id", "0 AS distance").dropna().distinct())
    visited = [frontier.frame]
    for distance in hop_range(max_hops):
        if frontier.rows == 0:
            break
        predecessors = reverse_adjacency.follow_uncrowded(frontier.frame, col("id"))
        candidates = union_all(
            [*visited, predecessors.selectExpr("dst AS id", "distance + 1 AS distance")]
        )
        frontier = Level.of(
            candidates.groupBy("id")
            .agg(F.min("distance").alias("distance"))
            .where(f"distance = {distance}")
        )
        visited.append(frontier.frame)
    return union_all(visited)


@dataclass(frozen=True)
class SearchSpace:
    """The edges available to a search of up to `max_hops`, plus the `distances_to` index if the search has targets.

    With targets, each edge is annotated once with the distance from its `dst` to the nearest target, and a hop reads
    only edges that can reach a target within the remaining hops. A path is therefore generated only if some walk
    completes it, although that walk may repeat a vertex or an edge. Without targets, nothing is pruned.
    """

    edges: DataFrame
    max_hops: int | None
    distances: DataFrame | None = None

    @classmethod
    def of(
        cls, edges: DataFrame, max_hops: int | None, targets: DataFrame | None = None
    ) -> "SearchSpace":
        if targets is None:
            return cls(edges, max_hops)
        edges = stage(edges)
        distances = distances_to(targets, edges, max_hops)
        return cls(
            skew_join(edges, distances.toDF("dst", "_distance"), "dst"),
            max_hops,
            distances,
        )

    def viable(self, initial_paths: DataFrame) -> DataFrame:
        """Return the rows whose `end` can reach a target within `max_hops`."""
        return (
            initial_paths
            if self.distances is None
            else semi_join(initial_paths, "end", self.distances, "id")
        )

    def steps(self, hop: int) -> Adjacency:
        """Return the edges that can still reach a target when traversed as hop number `hop`."""
        if self.distances is None:
            return self._adjacency
        within_hop_limit = (
            "true" if self.max_hops is None else f"_distance <= {self.max_hops - hop}"
        )
        return self._adjacency.transform(
            lambda edges: edges.where(within_hop_limit).drop("_distance")
        )

    def arrived(self, paths: DataFrame) -> DataFrame:
        """Return the rows whose `end` is a target."""
        if self.distances is None:
            return paths
        return semi_join(paths, "end", self.distances.where("distance = 0"), "id")

    @cached_property
    def _adjacency(self) -> Adjacency:
        return Adjacency.of(self.edges)
