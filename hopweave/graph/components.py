"""Weakly connected components and component-level reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, desc

from hopweave.operators.joins import skew_join
from hopweave.operators.ordered import number_rows
from hopweave.plans.staging import materialise_with_metric, stage


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component` to `vertices`: the minimum `id` connected to each vertex through `edges` (`src`, `dst`).

    Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The number of links never grows, the iteration count is roughly logarithmic in the longest
    path length, and no step collects all of a vertex's neighbours in one task.
    """
    links = stage(
        edges.where("src != dst")
        .selectExpr("greatest(src, dst) AS high", "least(src, dst) AS low")
        .distinct()
    )
    changed_count = 1
    while changed_count:
        links, changed_count = materialise_with_metric(
            stage, _small_star(_large_star(links)), count_if("moved")
        )
    roots = links.selectExpr("high AS id", "low AS component")
    return vertices.join(roots, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's `low` endpoint with that vertex's minimum neighbour, if it has a smaller one."""
    min_neighbours = (
        links.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return skew_join(links, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each vertex and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("least"))
    relinked = skew_join(links, min_neighbours, "high").selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )
    return relinked.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def with_component_sizes(members: DataFrame) -> DataFrame:
    """Add `component_size`, the row count of each `component`."""
    return skew_join(
        members,
        members.groupBy("component").agg(count("*").alias("component_size")),
        "component",
    )


def rank_members(members: DataFrame) -> DataFrame:
    """Add row number `place` to `with_component_sizes` output, ordered by size descending, `component` and `id`."""
    return number_rows(
        members, "place", order=[desc("component_size"), "component", "id"]
    )


def find_partially_flagged_components(members: DataFrame, flag: str) -> DataFrame:
    """Return all members of components that contain both flagged and unflagged vertices.

    Adds `component_size` and `flagged`, the number of members whose boolean column `flag` is true.
    """
    totals = members.groupBy("component").agg(
        count("*").alias("component_size"), count_if(flag).alias("flagged")
    )
    return skew_join(
        members, totals.where("flagged BETWEEN 1 AND component_size - 1"), "component"
    )
