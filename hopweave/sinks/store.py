"""A job's output directory, with atomic commits across multiple tables.

Each table is partitioned by the number of the batch that wrote it, `<table>/batch_no=<n>`, and is readable by any
engine. A batch writes its data partitions first and then commits by adding a row to the `batch_progress` table. Readers
only load partitions from committed batches, so they never see partial output from a failed job.

To upsert, append the changed rows and read them back with `latest`. Data is never deleted; `superseded` lists the
partitions that a retention policy can remove.
"""

import json
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, desc, from_json, inline, lit
from pyspark.sql.types import StructType

from hopweave.operators.dedup import latest_per_key, union_all
from hopweave.plans.concurrency import run_concurrently
from hopweave.plans.staging import scratch_path
from hopweave.sources.files import CSV_DIALECT
from hopweave.sources.folders import Folder

BATCH_COLUMN = "batch_no"

_PROGRESS = "batch_progress"
# A progress row records the earlier batches that never committed, and the first valid batch of each table.
_PROGRESS_SCHEMA = """abandoned array<bigint>, marks map<string, bigint>,
    tables map<string, struct<since: bigint, format: string, columns: string>>"""
_CLEARED_AT = "cleared_at_batch"
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Options that let text formats round-trip losslessly, except that CSV reads empty strings as null.
_FORMAT_OPTIONS = {
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **CSV_DIALECT,
        **_TIMESTAMP_OPTIONS,
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class TableStore:
    """Named tables and progress markers under one root directory. Supports a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._folder = Folder(spark, self.root)
        self._last = {BATCH_COLUMN: 0, "abandoned": [], "marks": {}, "tables": {}}

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "TableStore":
        """Create an empty temporary store on shared storage that is removed when the application ends."""
        return cls(spark, scratch_path(spark, purpose))

    def names(self, file_format: str | None = None) -> list[str]:
        """List the current table names, optionally filtered by file format."""
        return [
            name
            for name, metadata in self._progress()["tables"].items()
            if file_format in (None, metadata["format"])
        ]

    def mark(self, name: str, default: int | None = None) -> int | None:
        """Return a progress marker saved by an earlier batch, such as an input offset."""
        return self._progress()["marks"].get(name, default)

    def get(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it doesn't exist."""
        return self[name] if name in self.names() else None

    def __getitem__(self, name: str) -> DataFrame:
        return self._with_batches(name).drop(BATCH_COLUMN)

    def latest(
        self, name: str, key: Sequence[str], version: Sequence[str] = ()
    ) -> DataFrame:
        """Return the row with the highest `version` for each key, breaking ties by the most recent batch."""
        return latest_per_key(
            self._with_batches(name), key, [*version, BATCH_COLUMN]
        ).drop(BATCH_COLUMN)

    def current_batches(self, name: str) -> str:
        """Return a SQL predicate that other tools can use to select a table's current partitions."""
        progress = self._progress()
        range_predicate = f"{BATCH_COLUMN} BETWEEN {progress['tables'][name]['since']} AND {progress[BATCH_COLUMN]}"
        return f"{range_predicate} AND {BATCH_COLUMN} NOT IN ({', '.join(map(str, progress['abandoned'] or [0]))})"

    def commit(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        marks: Mapping[str, int | None] | None = None,
        file_format: str = "parquet",
    ) -> None:
        """Atomically commit one batch that replaces or appends to tables and saves progress markers."""
        replace, append = replace or {}, append or {}
        progress = self._progress()
        batch_no = self._begin()

        def write_table(name: str) -> dict:
            df = replace[name] if name in replace else append[name]
            if name == _PROGRESS or BATCH_COLUMN in map(str.lower, df.columns):
                raise ValueError(
                    f"the table name {_PROGRESS!r} and the column name {BATCH_COLUMN!r} are reserved"
                )
            metadata = {
                "since": batch_no,
                "format": file_format,
                "columns": df.schema.toDDL(),
            }
            if name not in replace and name in progress["tables"]:
                metadata = progress["tables"][name]
                df = _conform_to_schema(df, metadata["columns"], name)
            df.write.save(
                f"{self.root}/{name}/{BATCH_COLUMN}={batch_no}",
                **_file_options(metadata),
            )
            return metadata

        names = [*replace, *append]
        written_tables = dict(
            zip(names, run_concurrently(self.spark, write_table, names), strict=True)
        )
        self._finish(
            batch_no,
            progress["tables"] | written_tables,
            progress["marks"] | dict(marks or {}),
        )

    def drop(self, names: Collection[str]) -> None:
        """Logically drop the named tables, ignoring any that don't exist."""
        progress = self._progress()
        remaining_tables = {
            name: metadata
            for name, metadata in progress["tables"].items()
            if name not in names
        }
        self._finish(self._begin(), remaining_tables, progress["marks"])

    def clear(self) -> None:
        """Logically drop all tables and reset progress, so the next job or stream starts from the beginning."""
        batch_no = self._begin()
        self._finish(batch_no, {}, {_CLEARED_AT: batch_no})

    def compact(
        self, name: str, key: Sequence[str] = (), version: Sequence[str] = ()
    ) -> None:
        """Rewrite a table as a single batch, deduplicating with `latest` if `key` is given."""
        df = self.latest(name, key, version) if key else self[name]
        self.commit(
            {name: df.hint("rebalance")},
            file_format=self._progress()["tables"][name]["format"],
        )

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a stream that writes to this store."""
        return f"{self.root}/_streams/{name}_{self.mark(_CLEARED_AT, 0)}"

    def superseded(self, name: str) -> list[str]:
        """List the paths of a table's partitions that were replaced, dropped or written by a failed batch."""
        progress = self._progress()
        folder = Folder(self.spark, f"{self.root}/{name}")
        first_valid_batch = (
            progress["tables"].get(name, {}).get("since", progress[BATCH_COLUMN] + 1)
        )
        batches = sorted(
            int(entry.removeprefix(f"{BATCH_COLUMN}=")) for entry in folder.names()
        )
        return [
            f"{folder.path}/{BATCH_COLUMN}={n}"
            for n in batches
            if n < first_valid_batch or n in progress["abandoned"]
        ]

    def row_counts(self) -> DataFrame:
        """Return `table_name` and `row_count` for every table, computed from the written files."""
        return union_all(
            self[name].agg(lit(name).alias("table_name"), count("*").alias("row_count"))
            for name in self.names()
        )

    def _with_batches(self, name: str) -> DataFrame:
        metadata = self._progress()["tables"].get(name)
        if metadata is None:
            raise KeyError(f"{self.root} has no table {name!r}")
        predicate = self.current_batches(name)
        reader = self.spark.read.schema(f"{metadata['columns']}, {BATCH_COLUMN} bigint")
        return reader.load(f"{self.root}/{name}", **_file_options(metadata)).where(
            predicate
        )

    def _has_begun(self, batch_no: int) -> bool:
        return self._folder.holds(f"{_PROGRESS}/{BATCH_COLUMN}={batch_no}")

    def _progress(self) -> dict:
        """Return the progress row of the last committed batch."""
        if self._has_begun(self._last[BATCH_COLUMN] + 1):
            df = self.spark.read.schema(
                f"{_PROGRESS_SCHEMA}, {BATCH_COLUMN} bigint"
            ).parquet(f"{self.root}/{_PROGRESS}")
            for latest_row in (
                df.where(col(BATCH_COLUMN) > self._last[BATCH_COLUMN])
                .orderBy(desc(BATCH_COLUMN))
                .take(1)
            ):
                self._last = latest_row.asDict(recursive=True)
        return self._last

    def _begin(self) -> int:
        """Reserve an unused batch number by creating an empty partition for it in the progress table."""
        batch_no = self._progress()[BATCH_COLUMN] + 1
        while self._has_begun(batch_no):
            batch_no += 1
        Folder(
            self.spark, f"{self.root}/{_PROGRESS}/{BATCH_COLUMN}={batch_no}"
        ).create()
        return batch_no

    def _finish(self, batch_no: int, tables: dict, marks: dict) -> None:
        abandoned = [
            *self._last["abandoned"],
            *range(self._last[BATCH_COLUMN] + 1, batch_no),
        ]
        progress = {"abandoned": abandoned, "marks": marks, "tables": tables}
        if self._has_begun(batch_no + 1):
            raise RuntimeError(f"another writer has taken over {self.root}")
        row = from_json(
            lit(json.dumps(progress)), _PROGRESS_SCHEMA, {"mode": "FAILFAST"}
        )
        writer = (
            self.spark.range(1, numPartitions=1)
            .select(inline(array(row)))
            .write.mode("append")
        )
        writer.parquet(f"{self.root}/{_PROGRESS}/{BATCH_COLUMN}={batch_no}")
        self._last = {BATCH_COLUMN: batch_no, **progress}


def _file_options(metadata: dict) -> dict[str, str]:
    return {"format": metadata["format"], **_FORMAT_OPTIONS.get(metadata["format"], {})}


def _conform_to_schema(df: DataFrame, schema_ddl: str, name: str) -> DataFrame:
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema_ddl)
    }
    if dict(df.dtypes) != expected_types:
        raise ValueError(
            f"can't append {dict(df.dtypes)} to table {name!r} of {expected_types}"
        )
    return df.select(*expected_types)
