"""Route the feed's mixed record types into one table per label."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from hopweave.domains.finance.messages import (
    RECORD_TYPES,
    classify_messages,
    cast_field,
)
from hopweave.operators.dedup import union_all
from hopweave.plans.staging import stage
from hopweave.sinks.store import TableStore
from hopweave.streaming.avro import avro_as_json
from hopweave.streaming.ingest import Commit, follow

DEAD_LETTER_TABLE = "dead_letters"
_MAX_PARTITIONS = 1 << 16
_SNAPSHOT_LOADED = "snapshot_loaded"
_MAX_FIELDS = max(len(record_type.fields) for record_type in RECORD_TYPES.values())


def start_ingest_stream(
    feed: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each message to its label's table, or with its payload to the dead-letter table.

    Redeliveries and corrections are appended too; readers deduplicate by taking the highest `feed_offset` per key.
    """
    return follow(
        classify_messages(feed), store, "feed", _route_messages, interval=interval
    )


def decode_topic_messages(
    messages: DataFrame, avro_schemas: Mapping[int, dict] | None = None
) -> DataFrame:
    """Convert broker messages (`partition`, `offset`, `value`) from `stream_topics` to the feed schema.

    Values are JSON, or Avro if the registered `avro_schemas` are given. Offsets are only unique within a partition, so
    `feed_offset` combines offset and partition. Topics are keyed, so all versions of a record share a partition and
    stay in order. `feed_offset` does not need to be unique across topics.
    """
    payload = (
        avro_as_json("value", avro_schemas)
        if avro_schemas
        else col("value").cast("string")
    )
    return messages.select(
        expr(f"offset * {_MAX_PARTITIONS} + partition AS feed_offset"),
        payload.alias("payload"),
    )


def load_snapshot(feed: DataFrame, store: TableStore) -> None:
    """Load an initial batch into the tables that `start_ingest_stream` appends to. Later calls are no-ops."""
    if not store.mark(_SNAPSHOT_LOADED):
        raw_records = stage(
            _extract_raw_fields(classify_messages(feed)), partition_by=["destination"]
        )
        store.commit(append=_tables(raw_records), marks={_SNAPSHOT_LOADED: 1})


def deliveries(store: TableStore) -> DataFrame:
    """Read each ingested message's destination and selected typed fields back from the tables."""
    aliases = {
        "createTime": "create_time",
        "amount": "amount",
        "isBlocked": "is_blocked",
    }
    tables = [
        store[label].selectExpr(
            "feed_offset",
            f"'{label}' AS destination",
            f"{record_type.key} AS record_key",
            *[
                f"{field} AS {alias}"
                for field, alias in aliases.items()
                if field in record_type.fields
            ],
        )
        for label, record_type in RECORD_TYPES.items()
    ]
    dead_letters = store[DEAD_LETTER_TABLE].selectExpr(
        "feed_offset", "reason AS destination"
    )
    return union_all([*tables, dead_letters]).select(
        "feed_offset", "destination", "record_key", *aliases.values()
    )


def _route_messages(messages: DataFrame, commit: Commit) -> None:
    # Sorting clusters the cached blocks by label, so each table's write skips the blocks of other labels.
    raw_records = (
        _extract_raw_fields(messages).sortWithinPartitions("destination").persist()
    )
    try:
        # Materialize the cache first: the tables are written concurrently, and each would otherwise reparse the batch.
        raw_records.count()
        commit(append=_tables(raw_records))
    finally:
        raw_records.unpersist()


def _extract_raw_fields(messages: DataFrame) -> DataFrame:
    """Extract the fields declared by each message's label, so it is parsed only once regardless of destination.

    All labels share positional columns. With one column per field, most values sorted, stored and reread would be null.
    """
    dead_letter_payload = "if(record_key IS NULL, payload, NULL) AS payload"
    field_exprs = [
        f"{_field_expr_at(index)} AS field_{index}" for index in range(1, _MAX_FIELDS)
    ]
    return messages.selectExpr(
        "feed_offset", "destination", "record_key", dead_letter_payload, *field_exprs
    )


def _field_expr_at(index: int) -> str:
    """Build SQL that selects the field at `index` for a message's label (the key is 0), or null if there is none."""
    # One branch per field, rather than per label, keeps a batch's generated code small enough for the JVM to compile.
    labels_by_field = defaultdict(list)
    for label, record_type in RECORD_TYPES.items():
        if index < len(record_type.fields):
            labels_by_field[record_type.fields[index]].append(f"'{label}'")
    branches = [
        f"WHEN destination IN ({', '.join(labels)}) THEN document.{name}"
        for name, labels in labels_by_field.items()
    ]
    return f"CASE {' '.join(branches)} END"


def _tables(raw_records: DataFrame) -> dict[str, DataFrame]:
    tables = {
        label: raw_records.where(f"destination = '{label}'").select(
            "feed_offset",
            expr(f"record_key AS {record_type.key}"),
            *[
                cast_field(name, f"field_{index}").alias(name)
                for index, name in enumerate(record_type.fields[1:], 1)
            ],
        )
        for label, record_type in RECORD_TYPES.items()
    }
    dead_letters = raw_records.where("record_key IS NULL").selectExpr(
        "feed_offset", "destination AS reason", "payload"
    )
    return {**tables, DEAD_LETTER_TABLE: dead_letters}
