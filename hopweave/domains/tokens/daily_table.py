"""Register daily transfer directories as partitions of an external table without copying data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct

from hopweave.sinks.catalog import register_partitions, create_table, partitions
from hopweave.sources.folders import Folder

# `load_no` is a partition column, so the catalog records a date and its load number in a single operation.
_PARTITION_COLUMNS = ["block_date", "load_no"]
_SCHEMA = """transaction_hash string, log_index bigint, token_address string, from_address string, to_address string,
    amount double, block_timestamp timestamp, block_number bigint, block_hash string, block_date string, load_no int"""
_DAY_PREFIX = "block_date="


def write_partitioned_by_date(transfers: DataFrame, root: str) -> None:
    """Write transfers as Parquet, with one new `root/block_date=<date>` partition directory per day."""
    transfers.write.partitionBy("block_date").parquet(root)


def list_available_dates(spark: SparkSession, root: str) -> list[str]:
    """Return the sorted dates that have a partition directory under `root`."""
    return [
        name.removeprefix(_DAY_PREFIX)
        for name in Folder(spark, root).names()
        if name.startswith(_DAY_PREFIX)
    ]


def load_dates(
    spark: SparkSession,
    root: str,
    table: str,
    start_date: str,
    end_date: str,
    load_no: int | None = None,
) -> list[str]:
    """Register partitions from `start_date` to `end_date` inclusive in a catalog table and return the new dates.

    New partitions are tagged with `load_no`, which defaults to the table's highest load number plus one.
    """
    root = Folder(spark, root).uri()
    # Setting a location makes the table external, so dropping it never deletes the data files.
    create_table(spark, table, _SCHEMA, partition_by=_PARTITION_COLUMNS, location=root)
    load_no_by_date = {
        partition["block_date"]: int(partition["load_no"])
        for partition in partitions(spark, table)
    }
    new_dates = [
        date
        for date in list_available_dates(spark, root)
        if start_date <= date <= end_date and date not in load_no_by_date
    ]
    load_no = load_no or max(load_no_by_date.values(), default=0) + 1
    partition_specs = {
        f"{root}/{_DAY_PREFIX}{date}": {"block_date": date, "load_no": load_no}
        for date in new_dates
    }
    register_partitions(spark, table, partition_specs)
    return new_dates


def read_dates(
    spark: SparkSession, table: str, start_date: str, end_date: str
) -> DataFrame:
    """Read transfers from `start_date` to `end_date` inclusive. Partition pruning skips all other dates."""
    return spark.table(table).where(col("block_date").between(start_date, end_date))


def daily_summary(transfers: DataFrame) -> DataFrame:
    """Return row and distinct counts, the timestamp range and the load number for each loaded date."""
    return transfers.groupBy("block_date").agg(
        count("*").alias("row_count"),
        countDistinct("transaction_hash", "log_index").alias("transfers"),
        countDistinct("transaction_hash").alias("transactions"),
        countDistinct("token_address").alias("tokens"),
        F.min("block_timestamp").alias("first_time"),
        F.max("block_timestamp").alias("last_time"),
        F.min("load_no").alias("load_no"),
    )
