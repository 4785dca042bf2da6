"""Load the raw lines of an export into typed tables named `<folder>.<table>`."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from hopweave.operators.dedup import union_all
from hopweave.operators.joins import with_counts
from hopweave.plans.staging import stage
from hopweave.sinks.store import TableStore
from hopweave.sources.csv_exports import CsvLayout, with_reject_reason

QUARANTINE_TABLE = "quarantine"
LINE_COUNTS_TABLE = "line_counts"
_TABLE_KEY = ["folder", "table_name"]


def load_export(
    lines: DataFrame, layouts: Mapping[str, Mapping[str, CsvLayout]], store: TableStore
) -> None:
    """Overwrite every declared table, quarantine rejected lines with their `reason`, and record line counts.

    Lines are parsed, validated and partitioned by table in a single pass, so each table reads only its own partition.
    """
    table_layouts = {
        (folder, name): layout
        for folder, tables in layouts.items()
        for name, layout in tables.items()
    }
    parsed = with_reject_reason(lines, table_layouts).withColumn(
        "accepted", expr("line_no != 1 AND reason IS NULL")
    )
    staged = stage(
        parsed.withColumns(
            {
                "shelf": expr("if(accepted, folder || '.' || table_name, 'set_aside')"),
                "fields": expr("if(accepted, fields, NULL)"),
                "line_text": expr("if(accepted, NULL, line_text)"),
            }
        ),
        partition_by=["shelf"],
    )
    tables = {
        f"{folder}.{name}": layout.latest(
            layout.typed(staged.where(f"shelf = '{folder}.{name}'"))
        )
        for (folder, name), layout in table_layouts.items()
    }
    line_counts = staged.groupBy(*_TABLE_KEY).agg(
        expr("count_if(line_no != 1) AS data_lines"),
        expr("count_if(line_no != 1 AND NOT accepted) AS rejected"),
    )
    rejected = staged.where("shelf = 'set_aside' AND line_no != 1").select(
        *lines.columns, "reason"
    )
    store.commit({**tables, QUARANTINE_TABLE: rejected, LINE_COUNTS_TABLE: line_counts})


def build_load_report(store: TableStore) -> DataFrame:
    """Return load statistics for each table in the export. Loaded row and null counts come from the written files."""

    def count_nulls_per_row(name: str) -> DataFrame:
        folder, _, table = name.partition(".")
        df = store[name]
        null_count_expr = " + ".join(
            f"int(`{column}` IS NULL)" for column in df.columns
        )
        return df.selectExpr(
            f"'{folder}' AS folder",
            f"'{table}' AS table_name",
            f"{null_count_expr} AS nulls",
        )

    null_counts = union_all(
        count_nulls_per_row(name) for name in store.names() if "." in name
    )
    stats = null_counts.groupBy(*_TABLE_KEY).agg(
        count("*").alias("loaded"), F.sum("nulls").alias("null_fields")
    )
    return with_counts(store[LINE_COUNTS_TABLE], stats, _TABLE_KEY).selectExpr(
        *_TABLE_KEY,
        "data_lines",
        "rejected",
        "data_lines - rejected - loaded AS superseded",
        "loaded",
        "null_fields",
    )
