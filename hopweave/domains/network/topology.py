"""Network topology graph: service nodes send requests to load balancers, which distribute them to downstream nodes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from hopweave.functions.elements import element_id, format_path
from hopweave.graph.model import PropertyGraph, orient_edges
from hopweave.graph.paths import paths, reach
from hopweave.sources.csv_exports import CsvLayout
from hopweave.sources.files import TableLoader

NETWORK_TABLES = {
    "loadbalancer": CsvLayout("balancer_id bigint, name"),
    "servicenode": CsvLayout("node_id bigint, name, status"),
    "request": CsvLayout("id bigint, node_id bigint, balancer_id bigint"),
    "distribute": CsvLayout("id bigint, balancer_id bigint, node_id bigint"),
}


def build_topology_graph(load_table: TableLoader) -> PropertyGraph:
    """Build the topology graph, using `load_table` to load each table by name."""
    node = ("servicenode", "node_id")
    balancer = ("loadbalancer", "balancer_id")
    return (
        PropertyGraph()
        .add_vertices("servicenode", load_table("servicenode"), "node_id")
        .add_vertices("loadbalancer", load_table("loadbalancer"), "balancer_id")
        .add_edges("request", load_table("request"), node, balancer, key="id")
        .add_edges("distribute", load_table("distribute"), balancer, node, key="id")
    )


def find_downstream_paths(
    graph: PropertyGraph, nodes: DataFrame, max_hops: int
) -> DataFrame:
    """Find vertex paths of up to `max_hops` edges from the given service nodes (`id`), including zero-hop paths.

    Parallel edges are merged before the traversal; `routes` is the product of their counts along each path.
    """
    start_vertices = nodes.select(
        col("id").alias("start_node_id"), element_id("servicenode", "id").alias("id")
    )
    merged_edges = graph.links().groupBy("src", "dst").agg(count("*").alias("edge"))
    return paths(start_vertices, merged_edges, max_hops, min_hops=0).select(
        format_path("vertices").alias("path"),
        "start_node_id",
        col("end").alias("end_element"),
        "hops",
        expr(
            "aggregate(edges, 1L, (product, parallel) -> product * parallel) AS routes"
        ),
    )


def find_neighbourhood(
    graph: PropertyGraph, nodes: DataFrame, max_hops: int
) -> DataFrame:
    """Find all vertices within `max_hops` edges of any of the given service nodes, ignoring edge direction."""
    start_vertices = nodes.select(
        lit("any").alias("start"), element_id("servicenode", "id").alias("id")
    )
    reachable = reach(
        start_vertices,
        orient_edges(graph.links(), "both"),
        max_hops,
        include_start=True,
    )
    return (
        graph.all_vertices()
        .join(reachable, expr("element_id = end"))
        .selectExpr("element_id", "label", "properties['name'] AS name", "hops")
    )
