"""Build and analyze the component call graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from hopweave.graph.pagerank import pagerank
from hopweave.operators.ordered import number_rows
from hopweave.plans.staging import checkpoint
from hopweave.sinks.store import TableStore
from hopweave.sources.files import try_cast_columns

INVOCATION_TYPES = {
    **dict.fromkeys(
        ["invocation_id", "from_com_id", "to_com_id", "parent_id", "history_id"],
        "bigint",
    ),
    **dict.fromkeys(["req_time", "res_time"], "timestamp"),
    "cpu_usage": "double",
}


def build_weighted_edges(invocations: DataFrame) -> DataFrame:
    """Return one edge per caller and callee pair, weighted by call count."""
    return invocations.groupBy("from_com_id", "to_com_id").agg(
        count("*").alias("invocate_times")
    )


def build_tables(invocations: DataFrame, store: TableStore) -> None:
    """Write the typed `invocation` table and the `component_call` edge table with sequential edge IDs."""
    typed_invocations = try_cast_columns(invocations, INVOCATION_TYPES)
    edges = build_weighted_edges(typed_invocations)
    edges_with_ids = number_rows(edges, "edge_id", order=["from_com_id", "to_com_id"])
    store.commit(
        {
            "invocation": typed_invocations,
            "component_call": edges_with_ids.select("edge_id", *edges.columns),
        }
    )


def importance(invocations: DataFrame) -> DataFrame:
    """Compute each component's PageRank `score`, with edges weighted by call count."""
    edges = checkpoint(build_weighted_edges(invocations).toDF("src", "dst", "weight"))
    components = edges.selectExpr("explode(array(src, dst)) AS id").dropna().distinct()
    return pagerank(components, edges.dropna()).withColumnRenamed("id", "component_id")
