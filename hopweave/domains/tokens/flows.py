"""Build the address graph and trace transfer paths. A path may revisit an address but cannot reuse a transfer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from hopweave.functions.elements import element_id, format_path
from hopweave.graph.adjacency import Adjacency
from hopweave.graph.match import Match
from hopweave.graph.model import PropertyGraph, orient_edges
from hopweave.graph.path_counts import count_trails
from hopweave.graph.paths import paths
from hopweave.graph.timely import earliest_arrivals, edges_after, edges_between
from hopweave.operators.dedup import union_all
from hopweave.operators.joins import with_counts
from hopweave.plans.staging import stage

MAX_TRANSFERS = 3


def build_transfer_edges(
    transfers: DataFrame, *attributes: str, token: str | None = None
) -> DataFrame:
    """Build deduplicated `id`, `src`, `dst` edges from transfers with both addresses, optionally filtered by token."""
    filtered_transfers = (
        transfers if token is None else transfers.where(col("token_address") == token)
    )
    edges = filtered_transfers.where(
        "from_address IS NOT NULL AND to_address IS NOT NULL"
    ).selectExpr(
        "transaction_hash || ':' || log_index AS id",
        "from_address AS src",
        "to_address AS dst",
        *attributes,
    )
    return edges.distinct()


def build_address_graph(transfers: DataFrame) -> PropertyGraph:
    """Build a graph with token, sender and recipient addresses as vertices and transfers as edges."""
    addresses = transfers.selectExpr(
        "stack(3, token_address, true, from_address, false, to_address, false) AS (address, is_token)"
    )
    edges = build_transfer_edges(
        transfers, "token_address", "amount", "block_timestamp"
    )
    graph = PropertyGraph().add_union_vertices("Address", [(addresses, "address")])
    return graph.add_edges(
        "Transfer", edges, ("Address", "src"), ("Address", "dst"), key="id"
    )


def compute_address_degrees(graph: PropertyGraph) -> DataFrame:
    """Compute the out-degree, in-degree and distinct counterparty count of each address."""
    adjacencies = [
        graph.adjacencies.get(("Transfer", direction)) for direction in ("out", "in")
    ]
    if all(adjacencies):
        degrees = _compute_bucketed_degrees(*adjacencies)
    else:
        endpoints_expr = (
            "stack(2, src, dst, true, dst, src, false) AS (id, other, sent)"
        )
        degrees = _aggregate_degrees(
            graph.edge_rows("Transfer").selectExpr(endpoints_expr)
        )
    return with_counts(graph.vertices("Address"), degrees, "id").select(
        col("id").alias("address"),
        element_id("Address", "id").alias("element_id"),
        "is_token",
        *degrees.columns[1:],
    )


def _aggregate_degrees(endpoints: DataFrame) -> DataFrame:
    pair_counts = endpoints.groupBy("id", "other").agg(
        expr("count_if(sent) AS sent"), expr("count_if(NOT sent) AS received")
    )
    return pair_counts.groupBy("id").agg(
        F.sum("sent").alias("out_degree"),
        F.sum("received").alias("in_degree"),
        expr("count_if(other != id) AS neighbours"),
    )


def _compute_bucketed_degrees(
    out_adjacency: Adjacency, in_adjacency: Adjacency
) -> DataFrame:
    """Compute degrees from bucketed adjacency tables.

    An address is either a hub in both tables or has the same bucket in both, so only hub edges are shuffled.
    """
    adjacencies = {True: out_adjacency, False: in_adjacency}

    def select_endpoints(edges: DataFrame, is_outgoing: bool) -> DataFrame:
        return edges.selectExpr("src AS id", "dst AS other", f"{is_outgoing} AS sent")

    non_hub_endpoints = [
        select_endpoints(adjacency.ordinary, is_outgoing)
        for is_outgoing, adjacency in adjacencies.items()
    ]
    hub_endpoints = [
        select_endpoints(adjacency.hubs.edges, is_outgoing)
        for is_outgoing, adjacency in adjacencies.items()
        if adjacency.hubs
    ]
    return union_all(
        _aggregate_degrees(union_all(dfs))
        for dfs in (non_hub_endpoints, hub_endpoints)
        if dfs
    )


def _create_start_vertex(transfers: DataFrame, address: str) -> DataFrame:
    return transfers.sparkSession.sql(
        "SELECT :address AS id", args={"address": address}
    )


def find_upstream_wallets(
    transfers: DataFrame, collector: str, token: str
) -> DataFrame:
    """Find wallets upstream of `collector` by traversing a token's transfers in reverse."""
    reversed_edges = orient_edges(build_transfer_edges(transfers, token=token), "in")
    path_counts = count_trails(
        _create_start_vertex(transfers, collector), reversed_edges, MAX_TRANSFERS
    )
    return path_counts.groupBy(expr("end AS wallet")).agg(
        F.min("hops").alias("min_hops"), F.sum("paths").alias("paths")
    )


def find_indirectly_funded_wallets(transfers: DataFrame, controller: str) -> DataFrame:
    """Find wallets two or three hops from `controller`, with the number of paths of each length."""
    path_counts = count_trails(
        _create_start_vertex(transfers, controller),
        build_transfer_edges(transfers),
        MAX_TRANSFERS,
    ).where("hops >= 2")
    return path_counts.groupBy(expr("end AS wallet")).agg(
        expr("sum(if(hops = 2, paths, 0)) AS two_hop_paths"),
        expr("sum(if(hops = 3, paths, 0)) AS three_hop_paths"),
    )


def find_outflow_paths(transfers: DataFrame, origin: str, token: str) -> DataFrame:
    """Find all of a token's outgoing transfer paths from `origin`, up to `MAX_TRANSFERS` hops."""
    edges = build_transfer_edges(transfers, "amount", token=token).withColumn(
        "edge", struct("id", "amount")
    )
    return paths(
        _create_start_vertex(transfers, origin), edges, MAX_TRANSFERS, unique="edge"
    ).select(
        format_path("edges.id").alias("transfers"),
        format_path("vertices").alias("addresses"),
        "hops",
        expr("end AS end_address"),
        expr("element_at(edges, -1).amount AS last_amount"),
    )


def _build_temporal_edges(transfers: DataFrame, *attributes: str) -> DataFrame:
    return build_transfer_edges(transfers, "block_timestamp AS time", *attributes)


def find_tainted_wallets(transfers: DataFrame, origin: str) -> DataFrame:
    """Find other wallets reachable from `origin` by paths of any length with strictly increasing timestamps."""
    edges = stage(_build_temporal_edges(transfers))
    arrivals = earliest_arrivals(_create_start_vertex(transfers, origin), edges)
    incoming_counts = edges_after(edges, arrivals).groupBy(expr("dst AS id")).count()
    wallets = arrivals.where("hops > 0").join(incoming_counts, "id")
    return wallets.selectExpr(
        "id AS wallet",
        "arrived_at AS tainted_at",
        "hops AS min_hops",
        "count AS tainted_receipts",
    )


def find_transfers_between(
    transfers: DataFrame, origin: str, destination: str
) -> DataFrame:
    """Find transfers on any path from `origin` to `destination` with strictly increasing timestamps."""
    edges = _build_temporal_edges(transfers, "token_address", "amount")
    return edges_between(
        _create_start_vertex(transfers, origin),
        edges,
        _create_start_vertex(transfers, destination),
    ).selectExpr(
        "id AS transfer_id",
        "src AS from_address",
        "dst AS to_address",
        "token_address",
        "amount",
        "time AS sent_at",
    )


def find_co_funders(graph: PropertyGraph, controller: str) -> DataFrame:
    """Find other addresses that fund the same wallets as `controller`, with their `wallets` and `transfers` counts."""
    funded_match = Match.start_at(graph, f"Address[{controller}]", "controller").out(
        "Transfer", "wallet"
    )
    wallet_match = Match.start(
        graph, "Address", "wallet", among=funded_match.select("wallet.id")
    )
    funder_match = wallet_match.into(
        "Transfer", "funder", where=~col("funder.id").isin(col("wallet.id"), controller)
    )
    transfer_counts = (
        funder_match.select(address="funder.id", wallet="wallet.id")
        .groupBy("address", "wallet")
        .count()
    )
    return transfer_counts.groupBy("address").agg(
        count("*").alias("wallets"), F.sum("count").alias("transfers")
    )
