"""Parallel JDBC reads, using range partitioning for numeric and temporal keys and hash partitioning for other keys."""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, NumericType, TimestampType

# Default number of parallel connections per table.
DEFAULT_CONNECTIONS = 16

# Database-native SQL that hashes a key of any type to an integer, by JDBC subprotocol.
KEY_HASHES = {
    "clickhouse": "cityHash64(toString({key}))",
    "duckdb": "hash({key})",
    "mariadb": "crc32({key})",
    "mysql": "crc32({key})",
    "oracle": "ora_hash({key})",
    "postgresql": "hashtext(CAST({key} AS text))",
    "redshift": "fnv_hash({key})",
    "snowflake": "hash({key})",
    "trino": "crc32(to_utf8(CAST({key} AS varchar)))",
}


def read_jdbc(
    spark: SparkSession,
    options: Mapping[str, str],
    key: str | None,
    connections: int = DEFAULT_CONNECTIONS,
    key_hash: str | None = None,
) -> DataFrame:
    """Read the table specified by the JDBC `options`, partitioned by `partitionColumn` if set, otherwise by `key`.

    Bounds for a numeric or temporal key are queried from the database unless set in the options. Other keys are
    partitioned by `key_hash`, a SQL template with a `{key}` placeholder that defaults to the entry in `KEY_HASHES`. Each
    connection then scans the full table but fetches only its partition. Without a key or a hash, one connection is used.
    """
    column = options.get("partitionColumn", key)
    if not column or "lowerBound" in options:
        return spark.read.load(format="jdbc", **options)
    key_options = {
        **_without_partition_column(options),
        "dbtable": f"(SELECT {column} FROM {options['dbtable']}) only_key",
    }
    key_type = spark.read.load(format="jdbc", **key_options).schema[0].dataType
    if isinstance(key_type, NumericType | DateType | TimestampType):
        lower_bound, upper_bound = spark.read.load(
            format="jdbc", **bounds_options(options, column)
        ).first()
        return spark.read.load(
            format="jdbc",
            **range_options(options, column, lower_bound, upper_bound, connections),
        )

    properties = _without_partition_column(options)
    key_hash = key_hash or KEY_HASHES.get(options["url"].split(":")[1])
    if key_hash is None:
        return spark.read.load(format="jdbc", **properties)
    url = properties.pop("url")
    table = properties.pop("dbtable")
    predicates = hash_predicates(
        column, key_hash, int(options.get("numPartitions", connections))
    )
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties)


def hash_predicates(column: str, key_hash: str, connections: int) -> list[str]:
    """Build one predicate per connection. Each row matches exactly one, regardless of how null keys hash."""
    if connections < 1:
        raise ValueError("a table needs at least one connection")
    bucket_sql = f"abs(mod({key_hash.format(key=column)}, {connections}))"
    non_null_predicates = [
        f"({column} IS NOT NULL AND {bucket_sql} = {bucket})"
        for bucket in range(1, connections)
    ]
    return [f"({column} IS NULL OR {bucket_sql} = 0)", *non_null_predicates]


def bounds_options(options: Mapping[str, str], column: str) -> dict[str, str]:
    """Return JDBC options that push a min/max query on `column` down to the database."""
    bounds_query = f"SELECT min({column}) AS least_key, max({column}) AS greatest_key FROM {options['dbtable']}"
    return {**_without_partition_column(options), "dbtable": f"({bounds_query}) bounds"}


def range_options(
    options: Mapping[str, str],
    column: str,
    lower_bound: Any,
    upper_bound: Any,
    connections: int,
) -> dict[str, str]:
    """Return range partitioning options for a numeric or temporal key. Other keys and empty tables aren't partitioned."""
    if isinstance(lower_bound, int | float | Decimal):
        lower_bound, upper_bound = (
            min(max(int(bound), -(2**63)), 2**63 - 1)
            for bound in (lower_bound, upper_bound)
        )
    elif not isinstance(lower_bound, date):
        return _without_partition_column(options)
    partition_options = {
        "partitionColumn": column,
        "lowerBound": str(lower_bound),
        "upperBound": str(upper_bound),
    }
    return {"numPartitions": str(connections), **options, **partition_options}


def _without_partition_column(options: Mapping[str, str]) -> dict[str, str]:
    return {name: value for name, value in options.items() if name != "partitionColumn"}
