"""Streaming sources: file directories, Kafka topics, and ordered table replays."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FILES_PER_BATCH = 1_000


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = FILES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream existing and new files from `path`, reading at most `files_per_batch` per micro-batch."""
    reader = spark.readStream.schema(schema).format(file_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob. Using a glob lets the path also be a single file.
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.load(f"{parent}/{{{name}}}" if parent else f"{{{name}}}")


def stream_topics(
    spark: SparkSession,
    servers: str,
    topic_pattern: str,
    messages_per_batch: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream Kafka topics from their earliest offsets. Requires Spark's Kafka connector on the classpath."""
    reader = spark.readStream.format("kafka").options(
        **topic_options(servers, topic_pattern, messages_per_batch)
    )
    return reader.options(**(options or {})).load()


def topic_options(
    servers: str, topic_pattern: str, messages_per_batch: int | None = None
) -> dict[str, str]:
    """Build the Kafka connector options used by `stream_topics`."""
    rate_limit = (
        {"maxOffsetsPerTrigger": str(messages_per_batch)} if messages_per_batch else {}
    )
    return {
        "kafka.bootstrap.servers": servers,
        "subscribePattern": topic_pattern,
        "startingOffsets": "earliest",
        **rate_limit,
    }


def split_into_batches(
    df: DataFrame, order_col: str, num_batches: int
) -> list[DataFrame]:
    """Split a DataFrame into consecutive ranges of `order_col`, which must be a non-null integer column."""
    min_value, max_value = df.selectExpr(
        f"min({order_col})", f"max({order_col})"
    ).first()
    if min_value is None:
        return [df]
    stride = (max_value - min_value) // num_batches + 1
    return [
        df.where(
            f"{order_col} BETWEEN {start} AND {min(start + stride - 1, max_value)}"
        )
        for start in range(min_value, max_value + 1, stride)
    ]


def replay(
    df: DataFrame, order_col: str, landing_dir: str, deliveries: int
) -> Iterator[DataFrame]:
    """Append `df` to `landing_dir` in ranges of `order_col`, yielding a stream of the directory after each write.

    Each write becomes one micro-batch if the consumer processes all available data before advancing the iterator.
    This copies the data, so it is intended for testing restarts on a sample.
    """
    for batch_df in split_into_batches(df, order_col, deliveries):
        batch_df.write.mode("append").parquet(landing_dir)
        yield stream_files(
            df.sparkSession, landing_dir, df.schema, files_per_batch=None
        )
