"""Helpers for element ids and paths. An id such as `User[100]` identifies a vertex or edge across labels."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    lit,
    regexp_extract,
    size,
    when,
)
from pyspark.sql.types import DataType, StructType, TimestampType

from hopweave.functions.columns import ColumnOrName, as_column, sql_name
from hopweave.functions.text import empty_to_null

PATH_SEPARATOR = ">"
_ELEMENT_ID_PATTERN = r"(?s)^([^\[]+)\[(.*)\]$"


def element_id(label: str | Column, key: ColumnOrName) -> Column:
    """Build an element id from a label and key. Returns null if the key is null."""
    return concat(lit(label), lit("["), as_column(key).cast("string"), lit("]"))


def element_id_sql(label: str, key: str, key_type: DataType) -> str:
    """Build the SQL for an element id. `label` and `key` are SQL expressions, and the key can be of any type."""
    return f"concat({label}, '[', {value_text_sql(key, key_type)}, ']')"


def value_text_sql(value: str, data_type: DataType) -> str:
    """Build SQL that casts a key or property to a string. Timestamps use UTC; struct fields are comma-separated."""
    if isinstance(data_type, StructType):
        field_exprs = [
            value_text_sql(f"{value}.{sql_name(field.name)}", field.dataType)
            for field in data_type
        ]
        return " || ',' || ".join(field_exprs)
    if isinstance(data_type, TimestampType):
        return f"string(timestampadd(MICROSECOND, unix_micros({value}), timestamp_ntz '1970-01-01 00:00:00'))"
    return f"string({value})"


def element_label(element: ColumnOrName) -> Column:
    """Extract the label from an element id. Returns null if the id is malformed."""
    return empty_to_null(regexp_extract(element, _ELEMENT_ID_PATTERN, 1))


def element_key(element: ColumnOrName) -> Column:
    """Extract the key from an element id as a string. Returns null if the id is malformed."""
    return when(
        as_column(element).rlike(_ELEMENT_ID_PATTERN),
        regexp_extract(element, _ELEMENT_ID_PATTERN, 2),
    )


def split_element_id(element: str) -> tuple[str, str]:
    """Split a single element id into its label and key strings."""
    match = re.match(_ELEMENT_ID_PATTERN, element)
    if not match:
        raise ValueError(f"{element!r} is not of the form Label[key]")
    return match[1], match[2]


def format_path(ids: ColumnOrName) -> Column:
    """Format an array of ids as a path string, such as 'a>b>c'."""
    return array_join(as_column(ids).cast("array<string>"), PATH_SEPARATOR)


def is_simple_path(vertices: ColumnOrName) -> Column:
    """Check whether an array of vertices has no duplicates."""
    return size(array_distinct(vertices)) == size(vertices)
