"""Exactly-once streaming writes to a table store or to catalog tables."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hopweave.sinks.store import TableStore

# `TableStore.commit` with `marks` already bound for the current micro-batch.
Commit = Callable[..., None]


@dataclass(frozen=True)
class StreamGroup:
    """A streaming query (`leader`) and its downstream queries (`followers`), which run and stop together."""

    leader: StreamingQuery
    followers: Sequence[StreamingQuery]

    def catch_up(self) -> None:
        """Block until every query has processed all currently available data."""
        self.leader.processAllAvailable()
        with ThreadPoolExecutor(max(len(self.followers), 1)) as pool:
            list(pool.map(StreamingQuery.processAllAvailable, self.followers))

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        running = [self.leader, *self.followers]
        try:
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        for query in (self.leader, *self.followers):
            query.stop()


def follow(
    stream: DataFrame,
    store: TableStore,
    stream_name: str,
    process_batch: Callable[[DataFrame, Commit], None],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch to the store, resuming from the checkpoint for `stream_name`.

    `process_batch` receives a batch and a commit function, which it must call once with all its changes. The commit
    also records the batch ID, so retries after a crash are idempotent. With an `interval` such as '1 minute' the
    query keeps running; without one it stops after processing all available data.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.mark(stream_name, -1):
            process_batch(
                batch_df, partial(store.commit, marks={stream_name: batch_id})
            )
        else:
            # Stateful operators only commit their state when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch_once)
    return configure_writer(
        writer, store.stream_checkpoint(stream_name), interval
    ).start()


def append_to_table(
    stream: DataFrame, table: str, base_path: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a catalog table, creating it if needed, with its data and checkpoint under `base_path`.

    Spark's built-in table sink commits each micro-batch atomically and skips batches it has already committed.
    """
    writer = configure_writer(stream.writeStream, f"{base_path}/progress", interval)
    return writer.toTable(table, format="parquet", path=f"{base_path}/rows")


def configure_writer(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    """Set the checkpoint location and trigger: `processingTime` if `interval` is given, otherwise `availableNow`."""
    with_trigger = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return with_trigger.option("checkpointLocation", checkpoint_dir)


def deduplicate_stream(
    stream: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Emit one row per key, in the first micro-batch that contains it.

    Requires output mode 'update', and duplicates must have identical `value_cols`.

    `dropDuplicates` would shuffle a burst of redeliveries to one task, whereas an aggregation combines them map-side.
    It emits the keys updated by each batch; a key is new if its min and max batch timestamps are equal.
    """
    grouped = stream.withColumn("_batch_time", current_timestamp()).groupBy(*key_cols)
    is_new = F.min("_batch_time") == F.max("_batch_time")
    updated_df = grouped.agg(
        *[F.max(name).alias(name) for name in value_cols], is_new.alias("_is_new")
    )
    return updated_df.where("_is_new").drop("_is_new")


def stop_and_drop(query: StreamingQuery, store: TableStore) -> None:
    """Stop a streaming query and drop the tables in its store."""
    query.stop()
    store.clear()
