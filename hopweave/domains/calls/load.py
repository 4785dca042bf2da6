"""CPU load and latency analysis for components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    percentile_approx,
    sort_array,
)

from hopweave.functions.columns import nan_to_null
from hopweave.functions.elements import format_path
from hopweave.graph.paths import descendant_paths

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The rank error of an estimate is at most a component's call count divided by this value.
PERCENTILE_ACCURACY = 10_000


def _filter_high_cpu(invocations: DataFrame, cpu_above: float) -> DataFrame:
    return invocations.where("history_id IS NOT NULL").where(
        nan_to_null("cpu_usage") > cpu_above
    )


def find_high_cpu_components(invocations: DataFrame, cpu_above: float) -> DataFrame:
    """Return each load record whose CPU usage exceeds `cpu_above`, with its component and associated calls."""
    calls = _filter_high_cpu(invocations, cpu_above).where("to_com_id IS NOT NULL")
    return calls.groupBy("history_id", expr("to_com_id AS component_id")).agg(
        F.max("cpu_usage").alias("cpu_usage"),
        count("*").alias("invocations"),
        sort_array(collect_list("invocation_id")).alias("invocation_ids"),
    )


def find_high_cpu_call_stacks(invocations: DataFrame, cpu_above: float) -> DataFrame:
    """Return all direct and transitive descendants of each high-CPU call, with the call stack leading to each."""
    start_calls = _filter_high_cpu(invocations, cpu_above).selectExpr(
        "invocation_id AS id", "history_id"
    )
    stacks = descendant_paths(
        start_calls, invocations.selectExpr("parent_id AS src", "invocation_id AS dst")
    )
    callees = invocations.selectExpr("invocation_id AS end", "to_com_id AS end_com_id")
    return (
        stacks.join(callees, "end")
        .withColumn("path", format_path("vertices"))
        .selectExpr(
            "start AS start_id",
            "end AS end_id",
            "history_id",
            "hops AS depth",
            "end_com_id",
            "path",
        )
    )


def compute_latency_percentiles(invocations: DataFrame) -> DataFrame:
    """Compute latency in milliseconds per callee. Percentiles are estimated with mergeable, bounded-size sketches."""
    latencies = invocations.selectExpr(
        "to_com_id AS component_id",
        "(unix_micros(res_time) - unix_micros(req_time)) / 1000 AS latency",
    ).where("component_id IS NOT NULL AND latency >= 0")
    latency_stats = latencies.groupBy("component_id").agg(
        count("*").alias("calls"),
        F.max("latency").alias("max_ms"),
        percentile_approx(
            "latency", list(PERCENTILES.values()), PERCENTILE_ACCURACY
        ).alias("estimates"),
    )
    percentile_exprs = [
        f"estimates[{index}] AS {name}" for index, name in enumerate(PERCENTILES)
    ]
    return latency_stats.selectExpr(
        "component_id", "calls", "max_ms", *percentile_exprs
    )
