"""Materialise intermediate results on shared storage.

All data is written under `spark.checkpoint.dir`, so jobs tolerate executor loss. If that is unset, a subdirectory of
the warehouse is used, which is also shared by the executors.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import xxhash64

from hopweave.session import setting
from hopweave.sources.folders import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# No _SUCCESS marker is needed: staged data is only read by the job that wrote it, after the write completes.
_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Used for full tables. Unlike the default codec, zstd also compresses non-repetitive text such as hexadecimal keys.
COMPRESSION_OPTIONS = {"compression": "zstd"}


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or f"{urlparse(configured_dir).path.rstrip('/')}/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        fallback_dir = Folder(
            spark,
            f"{spark.conf.get('spark.sql.warehouse.dir')}/{unique_name('_checkpoints')}",
        )
        fallback_dir.create_temporary()
        sc.setCheckpointDir(fallback_dir.uri())
    return sc.getCheckpointDir()


def unique_name(purpose: str) -> str:
    """Return a unique directory or table name prefixed with `purpose`."""
    return f"{purpose}_{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new temporary path on shared storage that is kept until the application ends."""
    work_dir = Folder(spark, f"{_checkpoint_folder(spark)}/work")
    if not work_dir.exists():
        work_dir.create_temporary()
    return f"{work_dir.path}/{unique_name(purpose)}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. Cheaper than `stage` for narrow rows read in full."""
    _checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame as Parquet and read it back.

    Unlike a checkpoint, staged data supports column and partition pruning and gives the optimizer accurate size
    statistics.
    """
    return _copy(frame, scratch_path(frame.sparkSession, "stage"), partition_by)


def stage_bucketed(frame: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Like `stage`, but bucket and sort the data by `keys`, which must not be skewed.

    Spark only tracks bucketing for catalog tables, so this registers a table and drops it once it has been resolved.
    """
    spark = frame.sparkSession
    table_name = unique_name("staged")
    writer = (
        frame.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
    )
    writer.saveAsTable(
        table_name,
        format="parquet",
        path=scratch_path(spark, "stage"),
        **_NO_SUCCESS_FILE,
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def row_identity() -> Column:
    """Hash a row's Parquet file name and row index. The hash distinguishes duplicates and is stable across reads."""
    return xxhash64("_metadata.file_name", "_metadata.row_index")


@contextmanager
def staged_briefly(frame: DataFrame, release: bool = False) -> Iterator[DataFrame]:
    """Stage a large DataFrame for the duration of a `with` block and delete the files on exit.

    With `release`, the shuffle files from the write are cleaned up as in `stage_and_release`.
    """
    spark = frame.sparkSession
    with Folder(spark, scratch_path(spark, "stage")).created_briefly() as path:
        with (
            setting(spark, _SHUFFLE_CLEANUP_CONF, "true") if release else nullcontext()
        ):
            staged_df = _copy(frame.select("*"), f"{path}/rows")
        yield staged_df


def _copy(
    frame: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    frame.write.options(**_NO_SUCCESS_FILE, **options).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stage_and_release(frame: DataFrame) -> DataFrame:
    """Like `stage`, but clean up this step's shuffle files immediately instead of waiting for garbage collection.

    A job with several shuffle-heavy steps then only needs enough local disk for its largest step.
    """
    with setting(frame.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return stage(frame.select("*"))


def stage_compressed(frame: DataFrame) -> DataFrame:
    """Like `stage_and_release`, but use zstd, for data large enough that storage matters more than compression time."""
    with setting(frame.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return _copy(
            frame.select("*"),
            scratch_path(frame.sparkSession, "stage"),
            **COMPRESSION_OPTIONS,
        )


def materialise_with_metric(
    materialise: Callable[[DataFrame], DataFrame], frame: DataFrame, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialise a DataFrame with `checkpoint` or `stage`, computing an aggregate metric in the same pass."""
    observation = Observation()
    result_df = materialise(frame.observe(observation, metric.alias("value")))
    return result_df, observation.get["value"]
