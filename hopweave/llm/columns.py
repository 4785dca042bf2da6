"""Helpers for adding output columns to a DataFrame with an arbitrary schema."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, lit, sha2, transform

from hopweave.functions.columns import evaluate_once

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate an expensive struct once per row and add its fields, replacing columns with the same names."""
    name = unused_column_name(df, "record")
    return flatten_struct(df.withColumn(name, evaluate_once(struct_col)), name)


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Replace the struct column `name` with its fields."""
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it, even inside lambdas."""
    return transform(array(value), lambda x: func(x))[0]


def seeded_digest(seed: int, key_col: str) -> Column:
    """Return the hex SHA-256 of `<seed>:<key>`, a pseudorandom value reproducible on any system.

    A null key is treated as an empty string.
    """
    return sha2(concat_ws("", lit(f"{seed}:"), col(key_col).cast("string")), 256)
