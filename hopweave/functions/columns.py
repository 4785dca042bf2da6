"""Small helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    create_map,
    explode,
    expr,
    lit,
    nanvl,
    try_element_at,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name or SQL expression string to a Column. Columns are returned unchanged."""
    return expr(value) if isinstance(value, str) else value


def sql_string_literal(value: object) -> str:
    """Format a value as an escaped SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(value: ColumnOrName) -> Column:
    """Wrap an expensive expression so that downstream filters and projections reuse its result.

    The optimizer inlines a regular expression into every filter that references it, which would parse a
    document several times. Generator output is never inlined.
    """
    return explode(array(as_column(value)))


def lookup(mapping: dict, key: ColumnOrName) -> Column:
    """Look up `key` in a small literal map, returning null for unknown keys."""
    entries = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*entries), as_column(key))


def round_to_int(number: ColumnOrName) -> Column:
    """Round to the nearest 32-bit integer, with ties away from zero. Out-of-range values become null."""
    return F.round(number).try_cast("int")


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above every number."""
    return nanvl(number, lit(None))


def non_finite_to_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), as_column(number))
