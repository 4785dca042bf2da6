"""Manage Spark catalog tables for SQL users and other query engines.

Tables are external Parquet tables, so replacing or dropping one updates the catalog and never deletes data files.
"""

from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hopweave.functions.columns import sql_name, sql_string_literal
from hopweave.plans.staging import COMPRESSION_OPTIONS, scratch_path, unique_name
from hopweave.session import shuffle_partitions
from hopweave.sinks.store import BATCH_COLUMN, TableStore
from hopweave.sources.folders import Folder


class EmptyTableError(ValueError):
    """Raised when attempting to publish an empty DataFrame."""


def _quote_identifier(name: str) -> str:
    return ".".join(map(sql_name, name.split(".")))


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create a database if it does not exist."""
    location_clause = f" LOCATION {sql_string_literal(location)}" if location else ""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)}{location_clause}"
    )


def create_scratch_namespace(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named database and return its name. Its files are kept until the application ends."""
    namespace = unique_name(prefix)
    create_namespace(spark, namespace, scratch_path(spark, prefix))
    return namespace


def create_table(
    spark: SparkSession,
    table: str,
    schema: str,
    partition_by: Sequence[str] = (),
    location: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create a table with the given schema if it does not exist. `location` defaults to a new directory."""
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {_quote_identifier(table)} ({schema}) USING parquet"
    ]
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(sql_name, partition_by))})")
    clauses.append(
        f"LOCATION {sql_string_literal(location or _new_table_location(spark, table))}"
    )
    if properties:
        pairs = ", ".join(
            f"{sql_string_literal(key)} = {sql_string_literal(value)}"
            for key, value in properties.items()
        )
        clauses.append(f"TBLPROPERTIES ({pairs})")
    spark.sql(" ".join(clauses))


def register_partitions(
    spark: SparkSession, table: str, values_by_path: Mapping[str, Mapping[str, object]]
) -> None:
    """Register existing directories as table partitions with the given partition values, without moving files."""
    clauses = []
    for path, values in values_by_path.items():
        spec = ", ".join(
            f"{_quote_identifier(column)} = {sql_string_literal(value)}"
            for column, value in values.items()
        )
        clauses.append(f"PARTITION ({spec}) LOCATION {sql_string_literal(path)}")
    if clauses:
        spark.sql(
            f"ALTER TABLE {_quote_identifier(table)} ADD IF NOT EXISTS {' '.join(clauses)}"
        )


def partitions(spark: SparkSession, table: str) -> list[dict[str, str]]:
    """Return the column values of each table partition, reading only catalog metadata."""
    rows = spark.sql(f"SHOW PARTITIONS {_quote_identifier(table)}").collect()
    return [
        dict(
            map(unquote, segment.split("=", 1)) for segment in row.partition.split("/")
        )
        for row in rows
    ]


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """Return a table's TBLPROPERTIES as a dict."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {_quote_identifier(table)}").collect())


def overwrite_partitions(df: DataFrame, table: str, column: str) -> None:
    """Dynamically overwrite a table partitioned by `column`, replacing only the partitions present in `df`.

    `df` must have the table's columns and may read from the partitions being replaced. Spark's built-in overwrite
    would delete files that running queries still need, so this writes to a new directory and updates the partition
    locations afterwards. A failed write leaves the table unchanged, and each partition is replaced atomically.
    """
    spark = df.sparkSession
    folder = Folder(spark, _new_table_location(spark, table))
    df.hint("rebalance", column).write.partitionBy(column).parquet(folder.path)
    partition_dirs = [
        entry for entry in folder.names() if entry.startswith(f"{column}=")
    ]
    written = {
        f"{folder.path}/{entry}": unquote(entry.partition("=")[2])
        for entry in partition_dirs
    }
    existing = {values[column] for values in partitions(spark, table)}
    register_partitions(
        spark,
        table,
        {
            path: {column: value}
            for path, value in written.items()
            if value not in existing
        },
    )
    for path, value in written.items():
        if value in existing:
            partition_spec = (
                f"PARTITION ({sql_name(column)} = {sql_string_literal(value)})"
            )
            spark.sql(
                f"ALTER TABLE {_quote_identifier(table)} {partition_spec} SET LOCATION {sql_string_literal(path)}"
            )


def insert(df: DataFrame, table: str) -> None:
    """Append rows to an existing table, matching columns by name and casting them to the table's types."""
    target_schema = df.sparkSession.table(table).schema
    df.select(
        *[df[field.name].cast(field.dataType) for field in target_schema]
    ).write.insertInto(table)


def publish(df: DataFrame, table: str, mode: str = "overwrite") -> None:
    """Save a DataFrame as a table. If the table exists, `mode` selects 'overwrite' or 'append'.

    An empty DataFrame raises `EmptyTableError`, since it usually means that an upstream export failed.
    """
    spark = df.sparkSession
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    if df.isEmpty():
        raise EmptyTableError(f"no rows to publish as {table}")
    if mode == "append" and spark.catalog.tableExists(table):
        insert(df, table)
        return
    location = _new_table_location(spark, table)
    df.write.parquet(location)
    drop_tables(spark, [table])
    create_table(spark, table, df.schema.toDDL(), location=location)


def publish_bucketed(
    df: DataFrame,
    table: str,
    keys: str | list[str],
    num_buckets: int | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Create a table bucketed and sorted by `keys`, so later joins and aggregations on them avoid a shuffle.

    Rebalancing lets multiple tasks write a skewed bucket. With the default of one bucket per shuffle partition,
    each non-skewed bucket is a single file.
    """
    spark = df.sparkSession
    num_buckets = num_buckets or shuffle_partitions(spark)
    bucket_cols = [keys] if isinstance(keys, str) else keys
    writer = (
        df.hint("rebalance", *bucket_cols)
        .write.bucketBy(num_buckets, *bucket_cols)
        .sortBy(*bucket_cols)
    )
    writer.saveAsTable(
        table,
        format="parquet",
        partitionBy=partition_by,
        path=_new_table_location(spark, table),
        **COMPRESSION_OPTIONS,
    )
    return spark.table(table)


def register_bucketed_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    location: str,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Register the files at `location` as a table in place. They must already be bucketed and sorted by `keys`."""
    columns = ", ".join(map(sql_name, keys))
    clauses = f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {num_buckets} BUCKETS LOCATION {sql_string_literal(location)}"
    spark.sql(
        f"CREATE TABLE {_quote_identifier(table)} ({schema.toDDL()}) USING parquet {clauses}"
    )
    return spark.table(table)


def table_location(spark: SparkSession, table: str) -> str:
    """Return a table's storage location."""
    metadata_rows = spark.sql(
        f"DESCRIBE TABLE EXTENDED {_quote_identifier(table)}"
    ).collect()
    return {row.col_name: row.data_type for row in metadata_rows}["Location"]


def create_store_views(store: TableStore, namespace: str) -> None:
    """Create SQL views over the current batches of a store's Parquet tables. Call again after each commit."""
    for table in store.names(file_format="parquet"):
        quoted_path = sql_name(f"{Folder(store.spark, store.root).uri()}/{table}")
        query = f"SELECT * EXCEPT ({BATCH_COLUMN}) FROM parquet.{quoted_path} WHERE {store.current_batches(table)}"
        view = _quote_identifier(f"{namespace}.{table.replace('.', '_')}")
        store.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")


def drop_tables(spark: SparkSession, tables: Iterable[str]) -> None:
    """Drop external tables if they exist. Other table types are rejected, since dropping them could delete data."""
    for table in filter(spark.catalog.tableExists, tables):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} is not an external table; drop it yourself if its data may go"
            )
        spark.sql(f"DROP TABLE {_quote_identifier(table)}")


def _new_table_location(spark: SparkSession, table: str) -> str:
    namespace, _, unqualified_name = table.rpartition(".")
    database = spark.catalog.getDatabase(namespace or spark.catalog.currentDatabase())
    return f"{database.locationUri}/{unique_name(unqualified_name)}"
