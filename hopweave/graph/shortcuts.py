"""Two-hop reachability index that shares each hub's neighbourhood across start vertices instead of duplicating it."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hopweave.graph.paths import reach
from hopweave.operators.joins import semi_join, skew_join, tiled_join
from hopweave.plans.concurrency import run_concurrently
from hopweave.plans.staging import stage

# Vertices whose out-degree exceeds this threshold are hubs.
HUB_DEGREE = 500


class Shortcuts(NamedTuple):
    """A start reaches an item if and only if rows of `first` (start, via) and `second` (via, ...) join on `via`."""

    first: DataFrame
    second: DataFrame


def build_shortcuts(
    starts: DataFrame,
    edges: DataFrame,
    items: DataFrame,
    max_hops: int,
    hub_degree: int = HUB_DEGREE,
) -> Shortcuts:
    """Link each start (`id`) to the `items` that belong to a vertex (`id`) up to `max_hops` edges away.

    A `via` key represents the k-hop neighbourhood of a vertex. A search stops at a hub and records its remaining
    hops; each hub's neighbourhood is searched only once. Use `count_two_hop_endpoints` to count over the result.
    """
    edges, items = run_concurrently(
        edges.sparkSession, stage, [edges.select("src", "dst"), items]
    )
    hubs = stage(
        edges.groupBy(expr("src AS id"))
        .count()
        .where(f"count > {hub_degree}")
        .drop("count")
    )
    local_reach = reach(
        starts,
        skew_join(edges, hubs, expr("src = id"), "left_anti"),
        max_hops,
        include_start=True,
    )
    reached_hubs = semi_join(local_reach.where(f"hops < {max_hops}"), "end", hubs, "id")
    hub_reach = reach(hubs, edges, max_hops).withColumn(
        "allowed", expr(f"explode(sequence(hops, {max_hops}))")
    )
    hub_neighbourhoods = hub_reach.selectExpr(
        "end AS id", "struct(start AS id, allowed AS hops) AS via"
    )

    start_to_via = local_reach.selectExpr(
        "start", "struct(end AS id, 0 AS hops) AS via"
    )
    via_to_item = items.withColumn("via", expr("struct(id, 0 AS hops)")).drop("id")
    return Shortcuts(
        start_to_via.unionByName(
            reached_hubs.selectExpr(
                "start", f"struct(end AS id, {max_hops} - hops AS hops) AS via"
            )
        ),
        via_to_item.unionByName(
            tiled_join(items, hub_neighbourhoods, ["id"]).drop("id").distinct()
        ),
    )
