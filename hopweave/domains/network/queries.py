"""Topology reports over the `network` folder of `csv_lines`."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.domains.network import topology
from hopweave.graph.model import PropertyGraph
from hopweave.sources.csv_exports import CsvExport


def _load_graph(spark: SparkSession, data_dir: str) -> PropertyGraph:
    return topology.build_topology_graph(
        CsvExport.read(spark, data_dir, "network", topology.NETWORK_TABLES)
        .filed()
        .table
    )


def network_failure_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all paths of up to three hops downstream of a failed service node.

    One row per simple path of nodes and load balancers, with the number of routes along it. Includes the zero-hop
    path containing only the failed node.
    """
    graph = _load_graph(spark, data_dir)
    return topology.find_downstream_paths(
        graph, graph.vertices("servicenode").where("status = 'failed'"), max_hops=3
    )


def network_failure_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each load balancer and node to the nearest failed node, up to three undirected hops."""
    graph = _load_graph(spark, data_dir)
    return topology.find_neighbourhood(
        graph, graph.vertices("servicenode").where("status = 'failed'"), max_hops=3
    )


def network_element_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices and edges by label."""
    return _load_graph(spark, data_dir).element_counts()
