"""Helpers for JSON documents, arrays and structs."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    posexplode,
    struct,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from hopweave.functions.columns import ColumnOrName, evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "stumbled",
}


def with_parsed_json(
    df: DataFrame, json_col: str, schema: str, output_col: str = "document"
) -> DataFrame:
    """Parse `json_col` using `schema` (a struct or map type) and add the result as `output_col`.

    The result is null unless the entire string is a single JSON object. Spark's parsers stop after the first value,
    so the input is wrapped in an envelope whose last field is only reached if there is no trailing content.

    A value that doesn't match its declared type becomes null without affecting other fields. The streaming parser
    can't guarantee that, so the few records it flags as corrupt fall back to the slower variant parser.
    """
    envelope = concat(lit('{"values":['), json_col, lit('],"whole":true}'))
    fields = f"values: array<{schema}>, whole: boolean"
    streamed = from_json(
        envelope, f"struct<{fields}, stumbled: string>", _STRICT_JSON_OPTIONS
    )
    variant_fallback = try_variant_get(
        try_parse_json(envelope), "$", f"struct<{fields}>"
    )
    parsed = when(
        expr("_streamed.stumbled IS NULL"),
        struct("_streamed.values", "_streamed.whole"),
    )
    return (
        df.withColumn("_streamed", evaluate_once(streamed))
        .withColumn("_parsed", evaluate_once(parsed.otherwise(variant_fallback)))
        .withColumn(
            output_col,
            expr(
                "if(_parsed.whole AND size(_parsed.values) = 1, get(_parsed.values, 0), NULL)"
            ),
        )
        .drop("_streamed", "_parsed")
    )


def explode_with_position(
    df: DataFrame, array_col: str, element_col: str, position_col: str
) -> DataFrame:
    """Explode `array_col` into one row per element with its 1-based position, and drop the array."""
    exploded = df.select(
        "*", posexplode(array_col).alias(position_col, element_col)
    ).drop(array_col)
    return exploded.withColumn(position_col, expr(f"{position_col} + 1"))


def flatten(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten structs into columns named by their field path. Arrays are left unchanged."""

    def iter_leaf_paths(
        schema: StructType, prefix: tuple[str, ...]
    ) -> Iterator[tuple[str, ...]]:
        for field in schema:
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_paths(field.dataType, (*prefix, field.name))
            else:
                yield (*prefix, field.name)

    return df.select(
        *[
            col(".".join(f"`{name}`" for name in path)).alias(separator.join(path))
            for path in iter_leaf_paths(df.schema, ())
        ]
    )


def list_length(array_col: ColumnOrName) -> Column:
    """Return the array length, or 0 for a null array."""
    return coalesce(array_size(array_col), lit(0))


def first_where(
    array_col: ColumnOrName, predicate: Callable[[Column], Column]
) -> Column:
    """Return the first element that matches the predicate, or null if none does."""
    return try_element_at(F.filter(array_col, predicate), lit(1))


def last_where(
    array_col: ColumnOrName, predicate: Callable[[Column], Column]
) -> Column:
    """Return the last element that matches the predicate, or null if none does."""
    return try_element_at(F.filter(array_col, predicate), lit(-1))
