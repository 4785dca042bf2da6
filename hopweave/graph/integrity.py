"""Referential integrity and duplicate metrics for a graph's vertex and edge tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from hopweave.graph.model import PropertyGraph
from hopweave.operators.dedup import union_all
from hopweave.operators.joins import skew_join
from hopweave.plans.staging import checkpoint

_METRIC_COLUMNS = ["elements", "repeated", "isolated", "null_ends", "dangling"]


def integrity_report(
    graph: PropertyGraph, raw_vertices: DataFrame | None = None
) -> DataFrame:
    """Return one row of integrity metrics per `label` and `kind`, including those whose counts are all zero.

    For vertices, `elements` counts distinct keys, `repeated` counts duplicate rows beyond the first per key, and
    `isolated` counts vertices with no valid edge. Each edge row is counted under `null_ends`, `dangling` (an endpoint
    has no matching vertex) or `elements`; `repeated` counts parallel edges beyond the first.

    If the graph's tables were deduplicated, pass the original rows as `raw_vertices`, with the same schema as
    `all_vertices`, to report how many duplicates were removed.
    """
    input_vertices = graph.all_vertices() if raw_vertices is None else raw_vertices
    vertices = checkpoint(input_vertices.groupBy("label", "element_id").count())
    edges = graph.all_edge_rows().groupBy("label", "from_id", "to_id").count()
    for endpoint in ("from_id", "to_id"):
        edges = skew_join(
            edges,
            vertices.selectExpr(f"element_id AS {endpoint}", f"true AS has_{endpoint}"),
            endpoint,
            "left",
        )
    edges = checkpoint(
        edges.withColumn("valid", expr("coalesce(has_from_id AND has_to_id, false)"))
    )

    connected_ids = (
        edges.where("valid")
        .selectExpr("explode(array(from_id, to_id)) AS element_id")
        .distinct()
    )
    labels = [("vertex", graph.vertex_labels), ("edge", graph.edge_labels)]
    metric_dfs = [
        vertices.selectExpr(
            "label", "'vertex' AS kind", "1L AS elements", "count - 1 AS repeated"
        ),
        vertices.join(connected_ids, "element_id", "left_anti").selectExpr(
            "label", "'vertex' AS kind", "1L AS isolated"
        ),
        edges.selectExpr(
            "label",
            "'edge' AS kind",
            "if(valid, count, 0) AS elements",
            "if(valid, count - 1, 0) AS repeated",
            "if(from_id IS NULL OR to_id IS NULL, count, 0) AS null_ends",
            "if(valid OR from_id IS NULL OR to_id IS NULL, 0, count) AS dangling",
        ),
        *[
            vertices.sparkSession.tvf.explode(lit(list(names))).selectExpr(
                "col AS label", f"'{kind}' AS kind"
            )
            for kind, names in labels
        ],
    ]
    agg_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in _METRIC_COLUMNS
    ]
    return union_all(metric_dfs).groupBy("label", "kind").agg(*agg_exprs)
