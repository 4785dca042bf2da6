"""Small synthetic tables for each domain, with hand-computed expected results for each query.

Each module defines `TABLES` (table name to schema and rows) and `EXPECTED` (query name to expected rows).
Input rows may omit trailing nulls.
"""

from datetime import UTC, datetime
from typing import NamedTuple


class Part(NamedTuple):
    """The expected rows of a large result after filtering by `condition`."""

    condition: str
    rows: list[tuple]


def day(day_of_month: int, month: int = 6, year: int = 2025) -> datetime:
    return datetime(year, month, day_of_month, tzinfo=UTC)


def csv_lines(folder: str, **tables: str) -> dict:
    """Build the `csv_lines` table from one string per CSV export, with data lines separated by ' | '."""
    lines = [
        (folder, table_name, f"{table_name}.csv", line_no, line)
        for table_name, text in tables.items()
        for line_no, line in enumerate(["header", *text.split(" | ")], 1)
    ]
    schema = "line_id bigint, folder string, table_name string, file_name string, line_no int, line_text string"
    return {
        "csv_lines": (schema, [(line_id, *line) for line_id, line in enumerate(lines)])
    }
