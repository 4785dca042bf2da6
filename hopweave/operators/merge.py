"""Helpers for merging a batch into a table. `stored_df` is None until the table's first write."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from hopweave.operators.ordered import number_rows
from hopweave.operators.ranking import scalar_aggregate


def union_with_stored(stored_df: DataFrame | None, batch_df: DataFrame) -> DataFrame:
    """Union the stored rows with the batch, keeping only the batch's columns."""
    return (
        batch_df
        if stored_df is None
        else stored_df.select(*batch_df.columns).union(batch_df)
    )


def find_new_rows(
    stored_df: DataFrame | None, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate the batch and drop keys that are already stored. Append the result for an insert-only merge."""
    deduped = batch_df.dropDuplicates(list(keys))
    return (
        deduped
        if stored_df is None
        else deduped.join(stored_df, list(keys), "left_anti").select(*batch_df.columns)
    )


def new_dictionary_entries(
    stored_df: DataFrame | None, batch_df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return keys missing from a dictionary table, with surrogate IDs in `id_col` that follow the highest stored ID."""
    new_entries = number_rows(
        find_new_rows(stored_df, batch_df.select(*keys), keys), id_col, order=keys
    )
    if stored_df is None:
        return new_entries
    return new_entries.withColumn(
        id_col, col(id_col) + scalar_aggregate(stored_df, f"coalesce(max({id_col}), 0)")
    )


def update_where(
    df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Apply `updates` to rows that match `condition`, preserving column types."""
    types = {field.name: field.dataType for field in df.schema}
    return df.withColumns(
        {
            name: when(condition, value.cast(types[name])).otherwise(col(name))
            for name, value in updates.items()
        }
    )
