import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, input_file_name, spark_partition_id

from hopweave.plans.staging import unique_name
from hopweave.sinks.keyed import PARTITION_COLUMN


def sorted_null_safe(items) -> list:
    """Sort items by repr so that values containing nulls can be ordered."""
    return sorted(items, key=repr)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or SQL expressions over it, as sorted tuples for order-insensitive comparison."""
    collected = (df.selectExpr(*columns) if columns else df).collect()
    return sorted_null_safe(tuple(_to_utc(value) for value in row) for row in collected)


def values(df: DataFrame, column: str) -> list:
    return sorted_null_safe(row[0] for row in rows(df, column))


def utc(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def plan(df: DataFrame) -> str:
    """Return the physical plan. Once the DataFrame has been collected, this is the final adaptive (AQE) plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = values(
        df.select(spark_partition_id().alias("task")).groupBy("task").count(), "count"
    )
    return max(partition_sizes) / sum(partition_sizes)


def tables_exchanged_before_join(df: DataFrame) -> list[str]:
    """Return the catalog tables that the plan shuffles or broadcasts before their first join."""
    exchanged_tables, stack = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        stack = [entry for entry in stack if entry[0] < depth]
        if re.match(r"\w*(Join|Exchange)", operator):
            stack.append((depth, operator.split()[0]))
        elif (
            (scan := re.match(r"FileScan parquet ([\w.]+)", operator))
            and stack
            and "Exchange" in stack[-1][1]
        ):
            exchanged_tables.append(scan[1])
    return exchanged_tables


@contextmanager
def most_rows_made(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the maximum output row count of any operator in the block's queries."""
    status = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status.executionsList().last().executionId()

    def get_output_row_counts(exec_id: int) -> list[int]:
        totals = dict(
            re.findall(
                r"(?m)^(\d+) -> ([\d,]+)$",
                status.executionMetrics(exec_id).mkString("\n"),
            )
        )
        metrics = re.findall(
            r"number of output rows,(\d+)",
            status.execution(exec_id).get().metrics().mkString("\n"),
        )
        return [
            int(totals[metric].replace(",", ""))
            for metric in metrics
            if metric in totals
        ]

    exec_id_bounds = [run_marker_query()]
    yield lambda: max(
        count
        for exec_id in range(*exec_id_bounds)
        for count in get_output_row_counts(exec_id)
    )
    exec_id_bounds.append(run_marker_query())


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the total number of input records read by the block's jobs."""
    sc = spark.sparkContext
    tag = unique_name("reading")
    sc.addJobTag(tag)

    def count_input_records() -> int:
        jvm_sc = sc._jsc.sc()
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(
            sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
        )
        stages = {stage for job in jobs for stage in job.stageIds}
        # Spark evicts skipped stages from the status store first, and they read no input.
        retained_stages = filter(sc.statusTracker().getStageInfo, stages)
        return sum(
            jvm_sc.statusStore().lastStageAttempt(stage).inputRecords()
            for stage in retained_stages
        )

    try:
        yield count_input_records
    finally:
        sc.removeJobTag(tag)


def files_by_partition(spark: SparkSession, table: str) -> dict[int, frozenset[str]]:
    files = (
        spark.table(table)
        .select(PARTITION_COLUMN, input_file_name().alias("file"))
        .groupBy(PARTITION_COLUMN)
        .agg(collect_set("file"))
    )
    return {partition: frozenset(paths) for partition, paths in files.collect()}


def selected_names(request) -> list[str]:
    """Return the `name` parameter of each selected test that uses the requesting fixture in the same module."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    return [
        item.callspec.params["name"]
        for item in module_items
        if request.fixturename in item.fixturenames
    ]


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value
