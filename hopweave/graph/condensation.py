"""Topological layering of any directed graph, computed on its condensation (the DAG of strongly connected components).

Each component tracks its longest known path. An iteration can prepend an edge to a successor's path, or append the
path that starts at its own path's endpoint (pointer jumping). The number of iterations is therefore bounded by the
number of layers, and on a linear chain the path length doubles in every iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from hopweave.graph.adjacency import Adjacency
from hopweave.graph.model import orient_edges, remap_endpoints
from hopweave.graph.strong_components import strongly_connected_components
from hopweave.operators.dedup import union_all
from hopweave.operators.joins import semi_join, skew_join, with_counts
from hopweave.plans.staging import materialise_with_metric, stage


def assign_topological_layers(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the strongly connected `component` and `layer` to `vertices`, using the subgraph induced by their `id`s.

    Components with no outgoing edges are in layer 0. Every other component is one layer above its highest successor.
    Intermediate results have at most one row per vertex or edge.
    """
    vertices = stage(vertices)
    induced_edges = stage(
        semi_join(
            semi_join(edges.select("src", "dst"), "src", vertices, "id"),
            "dst",
            vertices,
            "id",
        )
    )
    components = stage(strongly_connected_components(vertices, induced_edges))
    dag_edges = (
        remap_endpoints(induced_edges, components.select("id", "component"))
        .where("src != dst")
        .distinct()
    )
    return with_counts(
        components,
        _longest_paths(dag_edges).selectExpr("id AS component", "hops AS layer"),
        "component",
    )


def _longest_paths(dag_edges: DataFrame) -> DataFrame:
    """Return the length (`hops`) and `end` of a longest path from each vertex (`id`) with an outgoing edge."""
    backwards = Adjacency.of(orient_edges(dag_edges, "in"))
    one_hop_paths = (
        backwards.edges().groupBy(expr("dst AS id")).agg(F.max("src").alias("end"))
    )
    best, changed_count = materialise_with_metric(
        stage, one_hop_paths.selectExpr("*", "1 AS hops", "true AS changed"), count("*")
    )
    while changed_count:
        best, changed_count = materialise_with_metric(
            stage, _lengthen(best, backwards), count_if("changed")
        )
    return best


def _lengthen(best: DataFrame, backwards: Adjacency) -> DataFrame:
    prepended = backwards.follow_uncrowded(best.where("changed"), col("id"))
    appended = skew_join(
        best, best.selectExpr("id AS end", "hops AS more", "end AS further"), "end"
    )
    candidates = [
        best.selectExpr("id", "hops", "end", "hops AS before"),
        prepended.selectExpr("dst AS id", "hops + 1 AS hops", "end"),
        appended.selectExpr("id", "hops + more AS hops", "further AS end"),
    ]
    agg_exprs = (
        "max(hops) AS hops",
        "max_by(end, hops) AS end",
        "max(hops) > max(before) AS changed",
    )
    return union_all(candidates).groupBy("id").agg(*map(expr, agg_exprs))
