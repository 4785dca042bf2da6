"""Per-vertex cohesion metrics: triangle count, square (4-cycle) count and local clustering coefficient.

Two hubs with n common neighbours share n(n - 1)/2 squares, so squares are counted without being enumerated. Each is
counted at its highest-degree vertex, using the wedges from there to the opposite vertex (Wang et al., "Vertex
Priority Based Butterfly Counting for Large-scale Bipartite Networks", 2019). This bounds the wedges per edge by its
smaller endpoint degree and avoids generating all pairs of a hub's neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from hopweave.graph.model import orient_edges, remap_endpoints
from hopweave.graph.triangles import triangles
from hopweave.operators.dedup import union_all
from hopweave.operators.joins import skew_join, tiled_join, with_counts
from hopweave.plans.staging import stage


def compute_cohesion_metrics(edges: DataFrame) -> DataFrame:
    """Compute `neighbours`, `triangles`, `squares` and the `clustering` coefficient per non-isolated vertex (`id`).

    Direction, self-loops and parallel edges are ignored. A square is a 4-cycle, with or without chords. The
    coefficient is the fraction of neighbour pairs that are adjacent, or 0 for a vertex with a single neighbour.
    """
    undirected = stage(
        orient_edges(edges.select("src", "dst").where("src != dst"), "both").distinct()
    )
    degrees = stage(
        undirected.groupBy(expr("src AS id")).agg(count("*").alias("neighbours"))
    )
    triangle_vertices = triangles(undirected.where("src < dst")).selectExpr(
        "explode(array(a, b, c)) AS id"
    )
    metrics = with_counts(
        degrees,
        triangle_vertices.groupBy("id").agg(count("*").alias("triangles")),
        "id",
    )
    clustering = expr("2 * triangles / greatest(neighbours * (neighbours - 1), 1)")
    return with_counts(metrics, _count_squares(undirected, degrees), "id").withColumn(
        "clustering", clustering
    )


def _count_squares(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Count squares per vertex. Any two of the n wedges from `top` to `far` form one, so each `middle` is in n - 1."""
    ranks = degrees.where("neighbours > 1").select("id", struct("neighbours", "id"))
    ranked = stage(remap_endpoints(edges, ranks))
    oriented = ranked.where("src < dst").selectExpr("src.id AS middle", "dst AS top")
    edge_pairs = tiled_join(
        oriented,
        ranked.selectExpr("src.id AS middle", "dst AS far"),
        ["middle"],
        measure_now=True,
    )
    wedges = edge_pairs.where("far < top").selectExpr(
        "top.id AS top", "far.id AS far", "middle"
    )
    wedge_counts = stage(wedges.groupBy("top", "far").count().where("count > 1"))
    endpoint_counts = wedge_counts.selectExpr(
        "explode(array(top, far)) AS id", "count * (count - 1) div 2 AS squares"
    )
    middle_counts = skew_join(wedges, wedge_counts, ["top", "far"]).selectExpr(
        "middle AS id", "count - 1 AS squares"
    )
    return (
        union_all([endpoint_counts, middle_counts])
        .groupBy("id")
        .agg(F.sum("squares").alias("squares"))
    )
