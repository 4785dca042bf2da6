"""Parse the raw lines of CSV exports into typed tables.

Exports arrive as a table of lines: `line_id` (export order), `folder`, `table_name`, `file_name`, `line_no`
(1 is a file's header) and `line_text`. A table is cleaned by dropping invalid data lines and deduplicating by key,
keeping the latest line.
"""

import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from hopweave.functions.columns import evaluate_once
from hopweave.functions.text import DECIMAL_PATTERN
from hopweave.operators.dedup import latest_per_key
from hopweave.operators.ordered import number_rows
from hopweave.plans.staging import checkpoint, stage
from hopweave.sources.files import read_table

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_SPLIT_FIELDS_SQL = rf"""
    CASE WHEN NOT contains(line_text, '"') THEN split(line_text, ',')
    ELSE transform(
        regexp_extract_all(line_text || ',', r'\G({_QUOTED_FIELD_PATTERN}|[^,]*+),'),
        field -> if(field RLIKE r'^{_QUOTED_FIELD_PATTERN}\z', replace(substr(field, 2, length(field) - 2), '""', '"'), field))
    END"""

# SQL parsing templates for types where a plain cast would be too lenient. <field> is the placeholder for the raw text.
_FIELD_PARSERS = {
    "string": "nullif(<field>, '')",
    "boolean": "if(lower(<field>) IN ('true', 'false'), try_cast(<field> AS boolean), NULL)",
    "double": f"if(trim(<field>) RLIKE r'{DECIMAL_PATTERN}', try_cast(<field> AS double), NULL)",
    "timestamp": "if(<field> LIKE '____-__-__ __:__:__', try_cast(<field> || 'Z' AS timestamp), NULL)",
    "uint64": (
        f"if(<field> RLIKE '^[0-9]+$' AND try_cast(<field> AS decimal(20,0)) < {2**64},"
        " try_cast(<field> AS decimal(20,0)), NULL)"
    ),
}


def _field_text(position: int) -> str:
    return f"get(fields, {position})"


def _field_value(position: int, data_type: str) -> str:
    template = _FIELD_PARSERS.get(data_type, f"try_cast(<field> AS {data_type})")
    return template.replace("<field>", _field_text(position))


@dataclass(frozen=True)
class CsvLayout:
    """The schema of a CSV table, as 'name type, ...', and the number of leading fields that form its key.

    Supports Spark SQL types plus `uint64`. Fields without a type default to string.
    """

    declaration: str
    key_fields: int = 1

    @property
    def types(self) -> dict[str, str]:
        fields = (
            field.strip().partition(" ")
            for field in re.split(r",(?![^(]*\))", self.declaration)
        )
        return {name: data_type or "string" for name, _, data_type in fields}

    @property
    def key(self) -> list[str]:
        return list(self.types)[: self.key_fields]

    def fault_sql(self) -> str:
        """Build a SQL expression over the `fields` array that returns a line's reject reason, or null if it is valid."""
        empty_key_checks = [
            f"{_field_text(position)} = ''" for position in range(self.key_fields)
        ]
        parse_error_checks = [
            f"({_field_text(position)} != '' AND {_field_value(position, data_type)} IS NULL)"
            for position, data_type in enumerate(self.types.values())
            if data_type != "string"
        ]
        return f"""CASE WHEN fields IS NULL THEN 'null_line'
            WHEN size(fields) != {len(self.types)} THEN 'field_count'
            WHEN {" OR ".join(empty_key_checks) or "false"} THEN 'empty_key'
            WHEN {" OR ".join(parse_error_checks) or "false"} THEN 'unreadable_field' END"""

    def typed(self, fields_df: DataFrame) -> DataFrame:
        """Select `line_id` and the typed columns from valid lines that were split by `with_fields`."""
        exprs = [
            f"{_field_value(i, data_type)} AS `{name}`"
            for i, (name, data_type) in enumerate(self.types.items())
        ]
        return fields_df.selectExpr("line_id", *exprs)

    def latest(self, typed_df: DataFrame) -> DataFrame:
        """Return the latest typed row for each key, or all rows if the table has no key."""
        return (
            latest_per_key(typed_df, self.key, ["line_id"]) if self.key else typed_df
        ).drop("line_id")


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Add a `fields` array containing each line's unquoted field values."""
    return lines_df.withColumn("fields", evaluate_once(_SPLIT_FIELDS_SQL))


def with_reject_reason(
    lines_df: DataFrame, layouts: Mapping[tuple[str, str], CsvLayout]
) -> DataFrame:
    """Add `fields` and a reject `reason` (null if valid) to lines from multiple (folder, table) pairs in one pass."""
    tables_by_check = defaultdict(list)
    for (folder, name), layout in layouts.items():
        tables_by_check[layout.fault_sql()].append(f"'{folder}/{name}'")
    checks = " ".join(
        f"WHEN _table IN ({', '.join(tables)}) THEN {check}"
        for check, tables in tables_by_check.items()
    )
    # The lambda forces interpreted evaluation. Codegen would put the checks in one method too large for the JIT.
    validation_sql = f"""inline(transform(array({_SPLIT_FIELDS_SQL}), fields ->
        struct(fields AS fields, CASE {checks} ELSE 'undeclared_table' END AS reason)))"""
    return (
        lines_df.selectExpr("*", "folder || '/' || table_name AS _table")
        .selectExpr("*", validation_sql)
        .drop("_table")
    )


class CsvExport:
    """The tables in one folder of an export. Each use of a table rescans the lines with its filter pushed down."""

    def __init__(
        self, lines_df: DataFrame, folder: str, layouts: Mapping[str, CsvLayout]
    ):
        self._lines = lines_df.where(col("folder") == folder).where("line_no != 1")
        self._folder = folder
        self._layouts = layouts
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        layouts: Mapping[str, CsvLayout],
    ) -> "CsvExport":
        """Read one export folder from the `csv_lines` table in `data_dir`."""
        return cls(read_table(spark, data_dir, "csv_lines"), folder, layouts)

    def filed(self, *names: str) -> "CsvExport":
        """Return an export of the named tables (default: all), staged on shared storage and partitioned by table.

        Staging takes one scan and pays off when many tables are read, especially if the lines aren't sorted by table.
        """
        layouts = {name: self._layouts[name] for name in names or self._layouts}
        lines_df = self._lines.where(col("table_name").isin(*layouts)).drop("file_name")
        return CsvExport(
            stage(lines_df, partition_by=["table_name"]), self._folder, layouts
        )

    def good_lines(self, name: str) -> DataFrame:
        """Return a table's valid lines as typed rows with `line_id`, before deduplication."""
        layout = self._layouts[name]
        fields_df = with_fields(self._lines.where(col("table_name") == name))
        return layout.typed(fields_df.where(f"{layout.fault_sql()} IS NULL"))

    def table(self, name: str) -> DataFrame:
        """Return a table's valid rows, deduplicated by key."""
        if name not in self._tables:
            self._tables[name] = self._layouts[name].latest(self.good_lines(name))
        return self._tables[name]


def read_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read files laid out as `root/<folder>/<table>[.<part>].csv` into a table of lines.

    Files are ordered by name, so rows in a later part supersede those in an earlier one.
    """
    raw_df = spark.read.text(root, recursiveFileLookup=True, pathGlobFilter="*.csv")
    # A scan yields the lines of a block in order; the checkpoint captures that order before any shuffle.
    lines_df = checkpoint(
        raw_df.selectExpr(
            "url_decode(replace(element_at(split(_metadata.file_path, '/'), -2), '+', '%2B')) AS folder",
            "substring_index(_metadata.file_name, '.', 1) AS table_name",
            "_metadata.file_path AS file_name",
            "struct(_metadata.file_block_start, monotonically_increasing_id() AS line) AS place",
            "value AS line_text",
        )
    )
    file_stem = regexp_replace("file_name", r"\.csv$", "")
    numbered_df = number_rows(lines_df, "line_no", order=["place"], by=["file_name"])
    return number_rows(numbered_df, "line_id", order=[file_stem, "line_no"]).drop(
        "place"
    )
