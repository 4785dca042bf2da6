"""Union and per-key deduplication operators."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, max_by, min_by, struct

from hopweave.functions.columns import ColumnOrName

_COPIES_PER_CHUNK = 100


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("a union needs at least one frame")
    if len(dfs) == 1:
        return dfs[0]
    # A balanced union tree keeps plan analysis close to linear in the number of DataFrames.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def number_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Add `output_col`, which numbers identical rows from 1 so that every row is distinct."""
    counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    # Split heavily duplicated rows into chunks and rebalance them across tasks before exploding, to avoid skew.
    chunks = counts.withColumn(
        "_first", expr(f"explode(sequence(1L, _copies, {_COPIES_PER_CHUNK}))")
    ).hint("rebalance")
    row_numbers = expr(
        f"explode(sequence(_first, least(_first + {_COPIES_PER_CHUNK - 1}, _copies)))"
    )
    return chunks.select(*df.columns, row_numbers.alias(output_col))


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by` with nulls first."""
    return _one_per_key(df, key_cols, order_by, max_by)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by` with nulls first."""
    return _one_per_key(df, key_cols, order_by, min_by)


def _one_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[..., Column],
) -> DataFrame:
    """Deduplicate with an aggregate rather than a window, so each task shuffles one row per key, even for hot keys."""
    value_cols = [expr(f"`{name}`") for name in df.columns if name not in key_cols]
    deduplicated = df.groupBy(*key_cols).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *[name if name in key_cols else f"_row.`{name}`" for name in df.columns]
    )
