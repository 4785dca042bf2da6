"""Readers for Parquet, CSV, JSON and text files."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hopweave.functions.nested import with_parsed_json
from hopweave.functions.text import trim
from hopweave.operators.ordered import number_rows
from hopweave.plans.staging import stage
from hopweave.sources.folders import Folder

# Loads a table by name.
TableLoader = Callable[[str], DataFrame]

# RFC 4180: a header line, and quotes doubled inside quoted fields.
CSV_DIALECT = {"header": "true", "escape": '"', "timeZone": "UTC"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def try_cast_columns(df: DataFrame, casts: Mapping[str, str]) -> DataFrame:
    """Cast the named columns, leaving the others unchanged. Values that fail to cast become null."""
    return df.withColumns(
        {name: col(name).try_cast(target_type) for name, target_type in casts.items()}
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    casts: Mapping[str, str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV with a header, applying `schema` by position or inferring the schema if none is given.

    Inferred integers are widened to bigint so that key types match across tables; `casts` then overrides individual
    column types. `multi_line` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    reader = spark.read.options(**CSV_DIALECT, multiLine=multi_line)
    if schema:
        return try_cast_columns(reader.csv(path, schema=schema), casts or {})
    df = reader.csv(path, inferSchema=True)
    bigint_casts = {
        name: "bigint" for name, data_type in df.dtypes if data_type == "int"
    }
    return try_cast_columns(df, {**bigint_casts, **(casts or {})})


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    casts: Mapping[str, Mapping[str, str]] | None = None,
) -> dict[str, DataFrame]:
    """Read each `.csv` entry in a directory with an inferred schema. The result and `casts` are keyed by file stem."""
    names = [
        name.removesuffix(".csv")
        for name in Folder(spark, folder).names()
        if name.endswith(".csv")
    ]
    return {
        name: read_csv(spark, f"{folder}/{name}.csv", casts=(casts or {}).get(name))
        for name in names
    }


def read_documents(spark: SparkSession, path: str, first_id: int = 1) -> DataFrame:
    """Read each file under `path` as one row: `file_id`, `file_name`, `modified_at` and the full text as `body`.

    For documents too large to fit in a single value, see `json_lists`.
    """
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    files_df = files_df.selectExpr(
        "path AS file_name",
        "modificationTime AS modified_at",
        "string(content) AS body",
    )
    # Assign IDs from the file listing alone, so the contents are read once and never sorted.
    return files_df.join(
        with_file_ids(files_df.drop("body"), first_id).drop("modified_at"), "file_name"
    )


def with_file_ids(listing_df: DataFrame, first_id: int = 1) -> DataFrame:
    """Add a sequential `file_id` in arrival order: by `modified_at`, then by `file_name`."""
    return stage(
        number_rows(
            listing_df, "file_id", order=["modified_at", "file_name"], first=first_id
        )
    )


def read_json_lines(
    spark: SparkSession, path: str, schema: str
) -> tuple[DataFrame, DataFrame]:
    """Read newline-delimited JSON and return (rows parsed with the struct `schema`, lines that aren't JSON objects)."""
    parsed_df = with_parsed_json(
        spark.read.text(path).where(trim("value") != ""), "value", schema
    )
    return (
        parsed_df.where("document IS NOT NULL").select("document.*"),
        parsed_df.where("document IS NULL").selectExpr("value AS line"),
    )


def read_line_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read trimmed lines from text files into an `entry` column, skipping blank lines and `#` comments."""
    entries_df = spark.read.text(path).select(trim("value").alias("entry"))
    return entries_df.where("entry != '' AND NOT startswith(entry, '#')")
