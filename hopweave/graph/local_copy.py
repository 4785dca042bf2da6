"""Copy a graph into bucketed tables optimised for repeated joins."""

from hopweave.functions.text import stable_id
from hopweave.graph.adjacency import Adjacency, Degrees
from hopweave.graph.model import Direction, PropertyGraph, orient_edges
from hopweave.operators.dedup import number_duplicates
from hopweave.plans.concurrency import run_concurrently
from hopweave.plans.staging import stage_compressed
from hopweave.session import shuffle_partitions
from hopweave.sinks.catalog import publish_bucketed

_DIRECTIONS: tuple[Direction, ...] = ("out", "in")


def copy_graph(
    graph: PropertyGraph, namespace: str, num_buckets: int | None = None
) -> PropertyGraph:
    """Write every label to new tables in `namespace` and return an equivalent graph backed by those tables.

    Vertices are bucketed and sorted by `id`. Edges are stored twice as an `Adjacency`: by source in `<label>_out` and
    by target in `<label>_in`, with the edges of hubs distributed across all buckets. A vertex lookup therefore reads
    one bucket, and pattern hops in either direction avoid shuffling the edges. Edges without a key get a surrogate
    `id`. If an edge label has the same source and target label, a hub in one direction is treated as a hub in both.
    """
    local_graph = PropertyGraph()
    for label in graph.vertex_labels:
        local_graph.add_vertices(
            label,
            publish_bucketed(
                graph.vertices(label), f"{namespace}.{label}", "id", num_buckets
            ),
            "id",
        )
    for label, edge in graph.edge_labels.items():
        outgoing, incoming = _copy_edges(graph, label, namespace, num_buckets)
        local_graph.add_edges(
            label,
            outgoing.edges(),
            (edge.source, "src"),
            (edge.target, "dst"),
            key="id",
        )
        local_graph.adjacencies |= {(label, "out"): outgoing, (label, "in"): incoming}
    return local_graph


def _copy_edges(
    graph: PropertyGraph, label: str, namespace: str, num_buckets: int | None
) -> list[Adjacency]:
    """Write both adjacency tables from one snapshot, so they stay consistent even if the source changes mid-copy."""
    edges_df = graph.edge_rows(label)
    if "id" not in edges_df.columns:
        numbered = number_duplicates(edges_df, "_copy")
        edges_df = numbered.select(
            *edges_df.columns, stable_id(*numbered.columns).alias("id")
        )
    edges_df, num_buckets = stage_compressed(
        edges_df
    ), num_buckets or shuffle_partitions(edges_df.sparkSession)
    edge = graph.edge_labels[label]
    degrees = (
        dict(zip(_DIRECTIONS, Degrees.both_ways(edges_df), strict=True))
        if edge.source == edge.target
        else {}
    )

    def write_adjacency(direction: Direction) -> Adjacency:
        table = f"{namespace}.{label}_{direction}"
        return Adjacency.of_staged(
            orient_edges(edges_df, direction),
            table,
            num_buckets,
            degrees.get(direction),
        )

    return run_concurrently(edges_df.sparkSession, write_adjacency, _DIRECTIONS)
