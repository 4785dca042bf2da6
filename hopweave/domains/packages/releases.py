"""Build failure lineage and release history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, expr

from hopweave.domains.packages.dependencies import build_dependency_edges
from hopweave.functions.nested import explode_with_position
from hopweave.graph.path_counts import count_simple_paths
from hopweave.operators.joins import tiled_join
from hopweave.plans.staging import checkpoint


def trace_failure_lineage(registry: DataFrame, max_hops: int) -> DataFrame:
    """For each artifact with a failed build, return its dependencies' failed builds and the number of paths to each."""
    failing = registry.where("array_contains(builds.status, 'failure')").selectExpr(
        "package_name AS id"
    )
    path_counts = count_simple_paths(
        failing, build_dependency_edges(registry), max_hops, targets=failing
    )
    path_stats = path_counts.groupBy(
        expr("start AS package_name"), expr("end AS dependency")
    ).agg(F.min("hops").alias("min_hops"), F.sum("paths").alias("paths"))
    failed_builds = registry.selectExpr(
        "package_name AS dependency", "inline(builds)"
    ).where("status = 'failure'")
    return tiled_join(checkpoint(path_stats), failed_builds, ["dependency"]).select(
        "package_name", "dependency", "build_id", "start_time", "min_hops", "paths"
    )


def get_release_history(registry: DataFrame) -> DataFrame:
    """Return each artifact's builds and deployments as one numbered sequence in chronological order.

    An artifact's history is stored in a single row, so it is sorted as an array without a shuffle.
    """

    def steps_sql(
        array_col: str, kind: str, time_field: str, build_id: str, environment: str
    ) -> str:
        return f"""coalesce(transform(array_compact({array_col}), (item, position) -> struct(
            item.{time_field} IS NULL AS undated, item.{time_field} AS happened_at, '{kind}' AS entry_kind, position AS position,
            item.status AS status, bigint({build_id}) AS build_id, string({environment}) AS environment)), array())"""

    builds = steps_sql("builds", "build", "start_time", "item.build_id", "NULL")
    deployments = steps_sql(
        "deployments", "deployment", "deployed_time", "NULL", "item.environment"
    )
    histories = registry.selectExpr(
        "package_name", f"sort_array({builds} || {deployments}) AS step"
    )
    with_previous = histories.withColumn(
        "previous_status", expr("slice(array(NULL) || step.status, 1, size(step))")
    )
    zipped_steps = with_previous.select(
        "package_name", arrays_zip("step", "previous_status").alias("links")
    )
    return explode_with_position(zipped_steps, "links", "link", "step_no").select(
        "package_name",
        "step_no",
        *[
            f"link.step.{name}"
            for name in (
                "entry_kind",
                "happened_at",
                "status",
                "build_id",
                "environment",
            )
        ],
        "link.previous_status",
    )
