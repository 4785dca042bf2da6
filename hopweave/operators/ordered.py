"""Row numbers and running aggregates over groups of any size.

A window function sorts each group in a single task. These operators range-partition by the grouping and ordering
columns instead, so a large group spans many partitions. Each partition is scanned independently and then combined
with the group's aggregate over the preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from hopweave.functions.columns import ColumnOrName, as_column
from hopweave.plans.staging import checkpoint

# monotonically_increasing_id() stores the position within a partition in its lower 33 bits.
_POSITION_BITS = 33


class Running(NamedTuple):
    """A running aggregate and the function that merges two of its partial results."""

    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    value: Column
    last_row: int = Window.currentRow

    def before_row(self) -> "Running":
        """Return the same aggregate with the current row excluded from the window frame."""
        return self._replace(last_row=-1)


def running_sum(column: ColumnOrName) -> Running:
    return Running(F.sum, lambda a, b: coalesce(a + b, a, b), as_column(column))


def running_count(condition: ColumnOrName) -> Running:
    return running_sum(when(as_column(condition), 1).otherwise(0))


def running_min(column: ColumnOrName) -> Running:
    return Running(F.min, least, as_column(column))


def running_max(column: ColumnOrName) -> Running:
    return Running(F.max, greatest, as_column(column))


def with_running(
    df: DataFrame,
    *steps: Mapping[str, Running],
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates within each `by` group. Each step may reference columns added by earlier steps."""
    result_df = _slice(df, order, by)
    partition_window = Window.partitionBy("_slice", *by).orderBy("_position")
    for step in steps:
        running_cols = []
        for name, agg in step.items():
            running_window = partition_window.rowsBetween(
                Window.unboundedPreceding, agg.last_row
            )
            partial_result = agg.aggregate(agg.value).over(running_window)
            running_cols.append(
                agg.combine(col(f"_before_{name}"), partial_result).alias(name)
            )
        result_df = _with_partition_offsets(result_df, step, by).select(
            *result_df.columns, *running_cols
        )
    return result_df.drop("_slice", "_position")


def number_rows(
    df: DataFrame,
    name: str,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    first: int = 1,
) -> DataFrame:
    """Add a bigint column `name` with consecutive row numbers within each `by` group, starting at `first`."""
    count_step = {name: running_sum("1")}
    if by:
        numbered_df = with_running(df, count_step, order=order, by=by)
        return numbered_df.withColumn(name, expr(f"`{name}` - 1 + {first}"))
    # With a single group, each row's position within its partition is already known, which saves a shuffle.
    offset_df = _with_partition_offsets(_slice(df, order, by), count_step, by)
    return offset_df.select(
        *df.columns,
        expr(f"coalesce(`_before_{name}`, 0) + _position + {first}").alias(name),
    )


def _slice(
    df: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort `df`, adding each row's partition ID (`_slice`) and index within it (`_position`).

    Range boundaries are sampled, so the checkpoint is required for every consumer to see the same partitions.
    """
    sort_cols = [*by, *order]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed_df = checkpoint(
        sorted_df.withColumn("_position", monotonically_increasing_id())
    )
    return indexed_df.withColumns(
        {
            "_slice": shiftright("_position", _POSITION_BITS),
            "_position": expr(f"_position & {(1 << _POSITION_BITS) - 1}"),
        }
    )


def _with_partition_offsets(
    df: DataFrame, step: Mapping[str, Running], by: Sequence[str]
) -> DataFrame:
    """Add a `_before_<name>` column per aggregate, computed over the group's rows in all preceding partitions."""
    totals_df = df.groupBy("_slice", *by).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in step.items()]
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = totals_df.select(
        struct("_slice", *by).alias("_part"),
        count("_slice").over(preceding_window).alias("_earlier_slices"),
        *[
            agg.aggregate(name).over(preceding_window).alias(f"_before_{name}")
            for name, agg in step.items()
        ],
    ).where("_earlier_slices > 0")
    # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
    return df.join(broadcast(offsets_df), struct("_slice", *by) == col("_part"), "left")
