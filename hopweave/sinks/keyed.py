"""Catalog tables that support updates and upserts by rewriting only the affected partitions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from hopweave.operators.merge import update_where
from hopweave.plans.staging import materialise_with_metric, stage
from hopweave.session import shuffle_partitions
from hopweave.sinks.catalog import create_table, overwrite_partitions, table_properties

PARTITION_COLUMN = "key_part"

_KEY_PROPERTY = "hopweave.key"
_PARTS_PROPERTY = "hopweave.parts"


@dataclass(frozen=True)
class KeyedTable:
    """A plain Parquet catalog table, hash-partitioned on its `key` columns into `parts` partitions.

    Writes rewrite only the affected partitions. This suits small changes to a large table that SQL users query
    directly. For batches that affect most partitions, append to a `TableStore` instead.
    """

    spark: SparkSession
    name: str
    key: Sequence[str]
    parts: int

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType,
        key: Sequence[str],
        parts: int | None = None,
    ) -> "KeyedTable":
        """Open a table, creating an empty one if needed. `parts` defaults to the number of shuffle partitions."""
        properties = {
            _KEY_PROPERTY: ",".join(key),
            _PARTS_PROPERTY: str(parts or shuffle_partitions(spark)),
        }
        create_table(
            spark,
            name,
            f"{schema.toNullable().toDDL()}, {PARTITION_COLUMN} int",
            [PARTITION_COLUMN],
            properties=properties,
        )
        return cls.open(spark, name)

    @classmethod
    def open(cls, spark: SparkSession, name: str) -> "KeyedTable":
        properties = table_properties(spark, name)
        return cls(
            spark,
            name,
            properties[_KEY_PROPERTY].split(","),
            int(properties[_PARTS_PROPERTY]),
        )

    def rows(self) -> DataFrame:
        """Return the table's rows as of the time the DataFrame is evaluated."""
        return self.spark.table(self.name).drop(PARTITION_COLUMN)

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows with the given keys, scanning only their partitions."""
        return self._partitions(self._parts_of(keys_df)).join(
            keys_df, list(self.key), "left_semi"
        )

    def update(self, condition: Column, updates: Mapping[str, Column]) -> None:
        """Apply `updates` to rows that match `condition`. Key columns can't be updated."""
        if {name.lower() for name in updates} & {name.lower() for name in self.key}:
            raise ValueError(f"the key of {self.name} can't be updated")
        if partition_ids := self._parts_of(self.rows().where(condition)):
            self._overwrite(
                update_where(self._partitions(partition_ids), condition, updates)
            )

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key. Matching is null-safe and the call is idempotent."""
        df, partition_ids = materialise_with_metric(
            stage, df.to(self.rows().schema), collect_set(self._part())
        )
        if partition_ids:
            keys_df = df.select(struct(*self.key).alias("_replaced"))
            unchanged_df = self._partitions(partition_ids).join(
                keys_df, struct(*self.key) == col("_replaced"), "left_anti"
            )
            self._overwrite(unchanged_df.union(df))

    def _part(self) -> Column:
        return pmod(xxhash64(*self.key), lit(self.parts)).cast("int")

    def _parts_of(self, df: DataFrame) -> list[int]:
        keys_df = df.to(self.rows().select(*self.key).schema)
        return keys_df.agg(collect_set(self._part())).first()[0]

    def _partitions(self, parts: Sequence[int]) -> DataFrame:
        return (
            self.spark.table(self.name)
            .where(col(PARTITION_COLUMN).isin(*parts))
            .drop(PARTITION_COLUMN)
        )

    def _overwrite(self, df: DataFrame) -> None:
        overwrite_partitions(
            df.withColumn(PARTITION_COLUMN, self._part()), self.name, PARTITION_COLUMN
        )
