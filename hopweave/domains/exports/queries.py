"""Export load query over `csv_lines`."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.domains.exports.layouts import EXPORT_LAYOUTS
from hopweave.domains.exports.load import load_export, build_load_report
from hopweave.sinks.store import TableStore
from hopweave.sources.files import read_table


def csv_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every export folder and report load statistics per table.

    Every data line is rejected, superseded by a later line with the same key, or loaded. Returns one row per table
    present in the export.
    """
    store = TableStore.scratch(spark, "exports")
    load_export(read_table(spark, data_dir, "csv_lines"), EXPORT_LAYOUTS, store)
    return build_load_report(store)
