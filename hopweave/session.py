"""SparkSession helpers and default configuration tuned for this library's jobs.

Results don't depend on these settings, so any existing session works too.
"""

import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark re-renders the query plan for the event log after every AQE stage, which is slow in the detailed format.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Generated methods over 8,000 bytes are never JIT-compiled, so it is faster for Spark to split them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Iterative jobs repeatedly generate the same classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Share one class loader across sessions so that generated classes are compiled and cached only once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state grows with the input, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to (original value, number of active overrides).
_conf_overrides: dict[tuple[SparkSession, str], tuple[str, int]] = {}
_conf_overrides_lock = threading.Lock()


def build_session(
    name: str = "hopweave",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Leave `master` unset under spark-submit; `settings` override the defaults."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session in the same application and apply `settings` without affecting queries on `spark`."""
    new_session = spark.newSession()
    inherited_conf = {
        name: value
        for name, value in spark.conf.getAll.items()
        if new_session.conf.isModifiable(name)
    }
    for name, value in (inherited_conf | dict(settings)).items():
        new_session.conf.set(name, value)
    return new_session


def moved(df: DataFrame, target_session: SparkSession) -> DataFrame:
    """Return `df` bound to another session in the same application."""
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return target_session.table(
            f"{target_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        target_session.catalog.dropGlobalTempView(view_name)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a memory or disk setting. Use `create_isolated_session` for settings that affect plans.

    The override is visible to concurrent queries. Contexts may overlap in any order; the last one to exit restores
    the original value.
    """
    key = spark, name
    with _conf_overrides_lock:
        original_value, ref_count = _conf_overrides.get(key) or (
            spark.conf.get(name),
            0,
        )
        spark.conf.set(name, value)
        _conf_overrides[key] = original_value, ref_count + 1
    try:
        yield
    finally:
        with _conf_overrides_lock:
            original_value, ref_count = _conf_overrides.pop(key)
            if ref_count > 1:
                _conf_overrides[key] = original_value, ref_count - 1
            else:
                spark.conf.set(name, original_value)
