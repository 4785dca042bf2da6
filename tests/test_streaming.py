import pytest
from pyspark.errors import StreamingQueryException

from hopweave.sinks.catalog import create_scratch_namespace
from hopweave.streaming import feeds
from hopweave.streaming.avro import schema_id
from hopweave.streaming.ingest import append_to_table, follow, stop_and_drop
from tests.helpers import rows, values


def test_batch_replay_after_crash_is_idempotent(spark, store, tmp_path):
    input_dir = str(tmp_path / "inbox")
    spark.range(0, 6, numPartitions=3).write.parquet(input_dir)
    stream_df = feeds.stream_files(spark, input_dir, "id bigint", files_per_batch=1)

    def append_batch(batch_df, commit):
        commit(append={"t": batch_df})

    def append_then_crash(batch_df, commit):
        append_batch(batch_df, commit)
        raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException):
        follow(stream_df, store, "feed", append_then_crash).awaitTermination()
    assert store["t"].count() == 2
    query = follow(stream_df, store, "feed", append_batch, interval="10 milliseconds")
    query.processAllAvailable()
    assert values(store["t"], "id") == list(range(6))
    stop_and_drop(query, store)
    assert (query.isActive, store.names()) == (False, [])
    follow(stream_df, store, "feed", append_batch).awaitTermination()
    assert store["t"].count() == 6


def test_append_to_table_writes_exactly_once_across_crash_recovery(spark, tmp_path):
    table = f"{create_scratch_namespace(spark, 'live')}.lines"
    input_dir = tmp_path / "inbox"
    table_dir = tmp_path / "lines"
    input_dir.mkdir()

    def write_and_ingest(file_ids: range) -> None:
        for file_id in file_ids:
            (input_dir / f"{file_id}.txt").write_text(str(file_id))
        stream_df = feeds.stream_files(
            spark, str(input_dir), "value string", files_per_batch=1, file_format="text"
        )
        append_to_table(stream_df, table, str(table_dir)).awaitTermination()

    write_and_ingest(range(25))
    assert spark.table(table).count() == 25
    # Delete the last batch's commit log entry to simulate a crash between the write and the checkpoint commit.
    for commit_file in (table_dir / "progress/commits").glob("*24*"):
        commit_file.unlink()
    write_and_ingest(range(25, 50))
    assert sorted(values(spark.table(table), "int(value)")) == list(range(50))
    assert (table_dir / "progress/commits/49").exists()
    assert not any(column.isPartition for column in spark.catalog.listColumns(table))


def test_split_into_batches_covers_all_rows_in_order(frame):
    df = frame("n bigint", [(n,) for n in (-(2**63), 0, 1, 2**63 - 1)])
    assert [
        values(batch_df, "n") for batch_df in feeds.split_into_batches(df, "n", 3)
    ] == [[-(2**63)], [0, 1], [2**63 - 1]]
    assert [
        batch_df.count() for batch_df in feeds.split_into_batches(df.limit(0), "n", 3)
    ] == [0]


def test_kafka_topics_start_from_earliest_offset():
    options = feeds.topic_options(
        "broker.invalid:9092", "bank_.*", messages_per_batch=100
    )
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "earliest",
        "100",
    )


def test_parses_schema_id_from_wire_format_header(frame):
    messages_df = frame(
        "n int, value binary",
        enumerate([b"\0\0\1\0\2rest", b"\1\0\0\0\1", b"\0\1", None]),
    )
    assert rows(messages_df.select("n", schema_id("value"))) == [
        (0, 65_538),
        (1, None),
        (2, None),
        (3, None),
    ]
