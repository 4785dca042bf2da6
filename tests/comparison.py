"""Compare Spark and DuckDB results as multisets of rows."""

import json
import math
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import Row

# Whitespace and key order are ignored in these columns.
JSON_COLUMNS = {
    "request_params",
    "response_params",
    "validation",
    "pulse_info_pulses",
    "url_list",
    "rules",
}
# Surrogate keys that the reference queries omit, because any unique value is valid.
GENERATED_IDS = {"entry_id", "edge_id", "fact_id"}


@cache
def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def diff_rows(
    columns: Sequence[str], rows: Sequence, reference: duckdb.DuckDBPyRelation
) -> str | None:
    """Describe how the Spark rows differ from the reference result, or return None if they match."""
    compared_cols = [
        name
        for name in columns
        if name in reference.columns or name not in GENERATED_IDS
    ]
    if compared_cols != reference.columns:
        return f"columns {compared_cols} instead of {reference.columns}"
    actual = _sort_rows(
        compared_cols, [[row[name] for name in compared_cols] for row in rows]
    )
    expected = _sort_rows(compared_cols, reference.fetchall())
    for got, want in zip(actual, expected):
        if not all(map(_values_match, got, want)):
            return f"{len(actual)} rows, {len(expected)} expected; first difference: {got} instead of {want}"
    return (
        None
        if len(actual) == len(expected)
        else f"{len(actual)} rows instead of {len(expected)}"
    )


def _sort_rows(columns: Sequence[str], rows: Sequence) -> list[list]:
    normalized = [
        [_normalize_value(name, value) for name, value in zip(columns, row)]
        for row in rows
    ]
    return sorted(
        normalized,
        key=lambda row: (repr([v for v in row if not isinstance(v, float)]), repr(row)),
    )


def _normalize_value(column: str, value):
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        return {
            name: _normalize_value(column, field)
            for name, field in sorted(value.items())
        }
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    if column in JSON_COLUMNS and value is not None:
        return json.dumps(json.loads(value), sort_keys=True)
    return value


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-12) or (
            math.isnan(got) and math.isnan(want)
        )
    return type(got) is type(want) and got == want
