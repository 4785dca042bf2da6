"""Call graph jobs and reports over `invocations`."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.domains.calls import call_graph, load
from hopweave.sinks.store import TableStore
from hopweave.sources.files import read_table


def call_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invocations into weighted edges and return them.

    One row per caller and callee pair, with a sequential edge ID. Null endpoints are included so that the weights
    sum to the total invocation count.
    """
    store = TableStore.scratch(spark, "call_graph")
    call_graph.build_tables(read_table(spark, data_dir, "invocations"), store)
    return store["component_call"]


def call_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each component's importance using weighted PageRank.

    A component scores highly if high-scoring components call it often. Scores are positive and sum to 1.
    """
    return call_graph.importance(read_table(spark, data_dir, "invocations"))


def call_high_load_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load records above 90% CPU, with their components and calls.

    One row per load record and component, listing the invocations that ran during that record.
    """
    return load.find_high_cpu_components(
        read_table(spark, data_dir, "invocations"), cpu_above=0.9
    )


def call_high_load_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all descendants of calls above 99.8% CPU.

    Shows how far load propagates. One row per high-CPU call and descendant, at any depth; traversal stops at a
    cycle in the parent references.
    """
    return load.find_high_cpu_call_stacks(
        read_table(spark, data_dir, "invocations"), cpu_above=0.998
    )


def call_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail latency for each called component.

    Calls with no response or a negative latency are excluded. Counts and maxima are exact; percentiles are
    approximate.
    """
    return load.compute_latency_percentiles(read_table(spark, data_dir, "invocations"))
