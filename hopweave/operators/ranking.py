"""Top-k rankings and overall totals for reports."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_list, row_number, sort_array

from hopweave.functions.columns import ColumnOrName, as_column
from hopweave.operators.ordered import number_rows


def top_k(
    df: DataFrame, k: int, order: Sequence[ColumnOrName], first_place: int = 1
) -> DataFrame:
    """Return the rows ranked `first_place` through `k` by `order`, with their rank in `place`.

    Each task keeps only its local top `k` rows, so the window never processes more than `k` rows.
    """
    top_df = df.orderBy(*order).limit(k)
    ranked = top_df.withColumn("place", row_number().over(Window.orderBy(*order)))
    return ranked.where(f"place >= {first_place}")


def top_fraction(
    df: DataFrame, fraction: Fraction, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return exactly the top `fraction` of rows by `order`, rounded down, with their rank in `place`."""
    ranked = number_rows(df, "place", order)
    return ranked.where(
        col("place") * fraction.denominator
        <= scalar_aggregate(ranked, "count(*)") * fraction.numerator
    )


def smallest_k_per_group(
    df: DataFrame, by: Sequence[str], value_col: str, k: int, output_col: str
) -> DataFrame:
    """Collect each group's `k` smallest distinct non-null values into the sorted array `output_col`.

    Spark applies the rank limit before the shuffle, so no task receives a whole group.
    """
    distinct_values = df.select(*by, value_col).dropna(subset=[value_col]).distinct()
    ranked = distinct_values.withColumn(
        "_rank", row_number().over(Window.partitionBy(*by).orderBy(value_col))
    )
    return (
        ranked.where(f"_rank <= {k}")
        .groupBy(*by)
        .agg(sort_array(collect_list(value_col)).alias(output_col))
    )


def scalar_aggregate(df: DataFrame, agg_expr: ColumnOrName) -> Column:
    """Return a global aggregate of `df` as a scalar subquery for use in another DataFrame's expressions."""
    return df.agg(as_column(agg_expr)).scalar()
