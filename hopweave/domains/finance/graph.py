"""The banking graph. Records of all labels share a common schema: `label`, `id`, `src`, `dst` and attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from hopweave.domains.finance.messages import RECORD_TYPES, read_records
from hopweave.functions.columns import lookup
from hopweave.graph.model import PropertyGraph
from hopweave.operators.dedup import latest_per_key, union_all
from hopweave.operators.joins import skew_join, with_counts
from hopweave.plans.staging import checkpoint, stage
from hopweave.sinks.store import TableStore

_EDGE_TYPES = [
    record_type for record_type in RECORD_TYPES.values() if record_type.is_edge
]


def build_banking_graph(
    feed: DataFrame, edge_labels: Sequence[str], attributes: Sequence[str]
) -> PropertyGraph:
    """Build a graph from the latest records of the given edge labels and their vertices, with the given attributes.

    The feed is parsed once, eagerly, and only the requested labels and attributes are shuffled and staged.
    """
    edge_types = [RECORD_TYPES[label] for label in edge_labels]
    vertex_labels = list(
        dict.fromkeys(
            endpoint[0]
            for edge in edge_types
            for endpoint in (edge.source, edge.target)
        )
    )
    records = read_records(feed, [*vertex_labels, *edge_labels], attributes)
    latest_records = stage(_get_latest_records(records), partition_by=["label"])

    def select_records(label: str, *columns: str) -> DataFrame:
        label_attributes = [
            name for name in attributes if name in RECORD_TYPES[label].fields
        ]
        return latest_records.where(f"label = '{label}'").select(
            *columns, *label_attributes
        )

    graph = PropertyGraph()
    for label in vertex_labels:
        graph.add_vertices(label, select_records(label, "id"), "id")
    for edge_type in edge_types:
        endpoints = (edge_type.source[0], "src"), (edge_type.target[0], "dst")
        graph.add_edges(
            edge_type.label,
            select_records(edge_type.label, "id", "src", "dst"),
            *endpoints,
            key="id",
        )
    return graph


def count_graph_elements(store: TableStore) -> DataFrame:
    """Return current `elements` and `blocked` counts per `label` and `kind` in the ingested tables, including zeros.

    An edge is counted only after both of its vertices have been ingested. All labels share the same two joins.
    """
    tables = []
    for label, record_type in RECORD_TYPES.items():
        exprs = (
            [f"{record_type.source[1]} AS src", f"{record_type.target[1]} AS dst"]
            if record_type.is_edge
            else []
        )
        exprs += [name for name in record_type.attributes if name == "isBlocked"]
        tables.append(
            store[label].selectExpr(
                "feed_offset", f"'{label}' AS label", f"{record_type.key} AS id", *exprs
            )
        )
    records = checkpoint(_get_latest_records(union_all(tables)))

    is_edge = col("label").isin(*[edge_type.label for edge_type in _EDGE_TYPES])
    vertices = records.where(~is_edge)
    edges = records.where(is_edge).withColumns(
        {
            "src_label": lookup(
                {edge_type.label: edge_type.source[0] for edge_type in _EDGE_TYPES},
                "label",
            ),
            "dst_label": lookup(
                {edge_type.label: edge_type.target[0] for edge_type in _EDGE_TYPES},
                "label",
            ),
        }
    )
    for endpoint in ("src", "dst"):
        vertex_keys = vertices.selectExpr(
            f"label AS {endpoint}_label", f"id AS {endpoint}"
        )
        edges = skew_join(edges, vertex_keys, vertex_keys.columns, "left_semi")

    grouped = union_all([vertices, edges]).groupBy("label")
    labels = store.spark.tvf.explode(lit(list(RECORD_TYPES))).toDF("label")
    return with_counts(
        labels.withColumn("kind", when(is_edge, "edge").otherwise("vertex")),
        grouped.agg(
            count("*").alias("elements"), count_if("isBlocked").alias("blocked")
        ),
        "label",
    )


def _get_latest_records(records: DataFrame) -> DataFrame:
    return latest_per_key(records, ["label", "id"], ["feed_offset"]).drop("feed_offset")
