"""Reference implementations of the queries in DuckDB SQL.

Each `sql/<name>.sql` is one SELECT, written for readability rather than speed: it joins and enumerates where the
Spark job aggregates or counts. The tests compare the two. A statement may select from another file by its name,
from `csv_<folder>_<table>` for the cleaned rows of an export table, and from `lines_<folder>_<table>` for that
table's valid lines before deduplication. Statements assume the UTC time zone.
"""

import re
from functools import cache
from pathlib import Path

from hopweave.domains.exports.layouts import EXPORT_LAYOUTS
from hopweave.sources.csv_exports import CsvLayout

_INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"

# Maps each CSV field type to its validation regex and DuckDB type.
_FIELD_PARSE_RULES = {
    "int": (_INTEGER_PATTERN, "INTEGER"),
    "bigint": (_INTEGER_PATTERN, "BIGINT"),
    "uint64": ("[0-9]+", "UBIGINT"),
    "double": (_NUMBER_PATTERN, "DOUBLE"),
    "decimal(12,2)": (_NUMBER_PATTERN, "DECIMAL(12,2)"),
    "boolean": ("(?i)true|false", "BOOLEAN"),
    "timestamp": (r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d", "TIMESTAMPTZ"),
    "string": ("(?s).+", "VARCHAR"),
}


def names() -> list[str]:
    """Return the sorted names of all statement files."""
    return sorted(_files())


def load_statement(name: str) -> str:
    """Load a statement with its dependencies, ready to run against views of the input tables."""
    return prepend_source_definitions(_files()[name])


def prepend_source_definitions(query: str) -> str:
    """Prepend a CTE for each statement or export view that `query` depends on, directly or transitively."""
    definitions = {**_build_export_views(), **_files()}
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if source in definitions and source not in dependencies:
                collect_dependencies(definitions[source])
                dependencies[source] = definitions[source]

    collect_dependencies(query)
    ctes = ",\n".join(
        f"{source} AS MATERIALIZED (\n{sql}\n)" for source, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)" if dependencies else query


@cache
def _files() -> dict[str, str]:
    return {
        path.stem: path.read_text().strip()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


@cache
def _build_export_views() -> dict[str, str]:
    views, count_queries = {}, []
    for folder, tables in EXPORT_LAYOUTS.items():
        for table, layout in tables.items():
            lines_view = f"lines_{folder}_{table}"
            clean_view = f"csv_{folder}_{table}"
            dedup_clause = (
                f"QUALIFY line_id = max(line_id) OVER (PARTITION BY {', '.join(layout.key)})"
                if layout.key
                else ""
            )
            null_count_expr = " + ".join(
                f'count(*) - count("{field}")' for field in layout.types
            )
            views[lines_view] = _build_valid_lines_sql(folder, table, layout)
            views[clean_view] = (
                f"SELECT * EXCLUDE (line_id) FROM {lines_view} {dedup_clause}"
            )
            count_queries.append(
                f"SELECT '{folder}' AS folder, '{table}' AS table_name, (SELECT count(*) FROM {lines_view}) AS faultless,"
                f" count(*) AS loaded, {null_count_expr} AS null_fields FROM {clean_view}"
            )
    return {**views, "export_tallies": "\nUNION ALL ".join(count_queries)}


def _build_valid_lines_sql(folder: str, table: str, layout: CsvLayout) -> str:
    select_exprs = []
    predicates = [f"len(fields) = {len(layout.types)}"]
    for position, (field, field_type) in enumerate(layout.types.items(), 1):
        pattern, sql_type = _FIELD_PARSE_RULES[field_type]
        raw_expr = f"fields[{position}]"
        cast_expr = f"CASE WHEN regexp_full_match({raw_expr}, '{pattern}') THEN TRY_CAST({raw_expr} AS {sql_type}) END"
        is_valid_empty = "false" if field in layout.key else f"{raw_expr} = ''"
        select_exprs.append(f'{cast_expr} AS "{field}"')
        predicates.append(f'("{field}" IS NOT NULL OR {is_valid_empty})')
    return (
        f"SELECT * EXCLUDE (fields) FROM (SELECT line_id, fields, {', '.join(select_exprs)} FROM export_fields"
        f" WHERE folder = '{folder}' AND table_name = '{table}') WHERE {' AND '.join(predicates)}"
    )
