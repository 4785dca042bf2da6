"""Tests for finance ingestion, using synthetic banking messages."""

import json
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from hopweave.domains.finance import ingest, live_catalog, live_totals
from hopweave.domains.finance.graph import count_graph_elements
from hopweave.domains.finance.messages import (
    MESSAGE_FIELDS,
    RECORD_TYPES,
    get_field_type,
    read_records,
)
from hopweave.sinks.catalog import create_scratch_namespace
from hopweave.streaming.feeds import replay, stream_files
from tests.helpers import rows, utc, values


def account(account_id, blocked=False) -> dict:
    return {"label": "Account", "accountId": account_id, "isBlocked": blocked}


def transfer(transfer_id: int, from_id: int, to_id: int, amount) -> dict:
    fields = {
        "fromId": from_id,
        "toId": to_id,
        "amount": amount,
        "createTime": "2022-06-01T00:00:00+08:00",
    }
    return {
        "label": "AccountTransferAccount",
        "accounttransferaccountId": transfer_id,
        **fields,
    }


MESSAGES = [
    account(1),
    transfer(1, 1, 2, 0.1),
    transfer(2, 1, 1, 0.2),
    account(1.5),
    transfer(3, 1, 2, None),
    account(2, blocked="true"),
    transfer(1, 1, 2, 0.1),
    {"label": "account", "accountId": 3},
    [],
]


@pytest.fixture
def feed(frame):
    return frame(
        "feed_offset bigint, payload string", enumerate(map(json.dumps, MESSAGES))
    )


def test_matches_label_with_unicode_escapes(frame):
    feed = frame(
        "feed_offset bigint, payload string",
        [(0, r'{"label": "\u0041ccount", "accountId": 5}')],
    )
    assert rows(
        read_records(feed, ["Account", "PersonOwnAccount"], []), "label", "id"
    ) == [("Account", 5)]


def test_restarts_do_not_duplicate_snapshot_or_messages(feed, store, tmp_path):
    def get_counts() -> list[tuple]:
        return rows(
            count_graph_elements(store).where("elements > 0"),
            "label",
            "elements",
            "blocked",
        )

    snapshot = feed.where("feed_offset < 3")
    ingest.load_snapshot(snapshot, store)
    assert get_counts() == [("Account", 1, 0), ("AccountTransferAccount", 1, 0)]
    for stream in replay(
        feed.where("feed_offset >= 3"),
        "feed_offset",
        str(tmp_path / "inbox"),
        deliveries=2,
    ):
        ingest.load_snapshot(snapshot, store)
        ingest.start_ingest_stream(stream, store).awaitTermination()
    assert get_counts() == [("Account", 2, 1), ("AccountTransferAccount", 3, 0)]
    assert values(ingest.deliveries(store), "feed_offset") == list(range(len(MESSAGES)))
    rejected = [(3, "no_key"), (7, "unknown_label"), (8, "bad_json")]
    assert rows(store[ingest.DEAD_LETTER_TABLE]) == [
        (n, reason, json.dumps(MESSAGES[n])) for n, reason in rejected
    ]
    assert (
        dict(store["Person"].dtypes).items()
        >= {
            "personId": "bigint",
            "birthday": "date",
            "isBlocked": "boolean",
        }.items()
    )


@pytest.fixture(params=["snapshot", "stream"])
def load(request, spark, frame, store, tmp_path):
    """Return a function that loads (offset, payload) pairs into the store as a snapshot or a stream."""

    def load_messages(messages) -> None:
        feed = frame("feed_offset bigint, payload string", messages)
        landing_dir = str(tmp_path / "inbox")
        if request.param == "snapshot":
            ingest.load_snapshot(feed, store)
        else:
            feed.coalesce(1).write.parquet(landing_dir)
            ingest.start_ingest_stream(
                stream_files(spark, landing_dir, feed.schema), store
            ).awaitTermination()

    return load_messages


def test_routes_full_minimal_and_duplicate_messages_to_typed_tables(load, store):
    values_by_type = {
        "timestamp": utc("2022-06-01"),
        "date": date(1990, 1, 2),
        "boolean": True,
    }
    field_values = {
        name: values_by_type.get(
            get_field_type(name), name if get_field_type(name) == "string" else i
        )
        for i, name in enumerate(MESSAGE_FIELDS)
    }
    messages = [(3, None), (4, ""), (5, '{"label": "Loan", "loanId": null}')]
    for label, spec in RECORD_TYPES.items():
        messages += [(1, json.dumps(field_values | {"label": label}, default=str))] * 2
        messages.append(
            (None, json.dumps({"label": label, spec.key: 7, "createTime": "never"}))
        )
    load(messages)
    for label, spec in RECORD_TYPES.items():
        full_row = (1, *map(field_values.get, spec.fields))
        minimal_row = (None, 7, *[None] * len(spec.fields[1:]))
        table = store[label]
        assert table.dtypes == [
            ("feed_offset", "bigint"),
            *[(name, get_field_type(name)) for name in spec.fields],
        ]
        assert rows(table) == [full_row, full_row, minimal_row]
    rejected = [
        (3, "bad_json", None),
        (4, "bad_json", ""),
        (5, "no_key", messages[2][1]),
    ]
    assert rows(store[ingest.DEAD_LETTER_TABLE]) == rejected


def test_empty_feed_creates_empty_tables(load, store):
    load([])
    assert set(store.names()) == {*RECORD_TYPES, ingest.DEAD_LETTER_TABLE}
    assert rows(ingest.deliveries(store)) == []


def test_staged_batch_field_count_matches_widest_record_type(load, monkeypatch):
    staged_cols = []
    monkeypatch.setattr(
        ingest, "_tables", lambda staged_df: staged_cols.extend(staged_df.columns)
    )
    load([(0, json.dumps(account(1)))])
    fields = set(staged_cols) - {"feed_offset", "destination", "payload"}
    assert len(fields) == max(len(spec.fields) for spec in RECORD_TYPES.values())


def test_live_totals_recover_from_crash_after_commit(
    feed, store, tmp_path, monkeypatch
):
    def run_stream(stream) -> None:
        live_totals.start_totals_stream(
            stream, store, "2022-01-01", "2023-01-01"
        ).awaitTermination()

    def commit_then_crash(**changes) -> None:
        monkeypatch.undo()
        store.commit(**changes)
        raise RuntimeError("power cut")

    streams = replay(feed, "feed_offset", str(tmp_path / "inbox"), deliveries=3)
    monkeypatch.setattr(store, "commit", commit_then_crash)
    with pytest.raises(StreamingQueryException):
        run_stream(next(streams))
    assert values(live_totals.read_current_totals(store), "account_id") == [1]
    for stream in streams:
        run_stream(stream)
    expected = [(1, 3, 0.1 + 0.2, 0.2, 1, 0.2, 0.2), (2, 0, 0.0, -1.0, 2, 0.1, 0.1)]
    assert rows(live_totals.read_current_totals(store)) == expected
    live_totals.compact_totals(store)
    assert (
        rows(live_totals.read_current_totals(store)),
        store["transfer_totals"].count(),
    ) == (expected, 2)


def test_ingests_topics_with_overlapping_offsets(frame, store, tmp_path):
    produced = [
        ("accounts", 0, 0, account(1)),
        ("accounts", 1, 0, account(2)),
        ("accounts", 0, 1, account(1, True)),
    ]
    produced += [("transfers", 0, 0, transfer(1, 1, 2, 5)), ("transfers", 1, 0, [])]
    messages = [
        (*metadata, json.dumps(message).encode()) for *metadata, message in produced
    ]
    kafka_df = frame(
        "topic string, partition int, offset bigint, value binary", messages
    )
    for stream in replay(kafka_df, "offset", str(tmp_path / "inbox"), deliveries=1):
        ingest.start_ingest_stream(
            ingest.decode_topic_messages(stream), store
        ).awaitTermination()
    counts = rows(
        count_graph_elements(store).where("elements > 0"),
        "label",
        "elements",
        "blocked",
    )
    assert counts == [("Account", 2, 1), ("AccountTransferAccount", 1, 0)]
    assert len(set(values(store["Account"], "feed_offset"))) == 3
    assert rows(store[ingest.DEAD_LETTER_TABLE], "reason", "payload") == [
        ("bad_json", "[]")
    ]


def test_catalog_streams_append_incrementally_and_recover_from_crash(
    spark, feed, tmp_path
):
    namespace = create_scratch_namespace(spark, "live")
    root = tmp_path / "live"
    landing_dir = str(tmp_path / "inbox")

    def get_counts() -> list[int]:
        return [
            spark.table(f"{namespace}.{name}").count()
            for name in ("account", "accounttransferaccount", "loan")
        ]

    feed.where("feed_offset < 3").write.parquet(landing_dir)
    stream = stream_files(spark, landing_dir, feed.schema)
    live_catalog.start_catalog_streams(stream, namespace, str(root)).wait()
    # Delete the checkpoint commit log entries to simulate a crash just after the first batches were written.
    for stream_dir in ("records", "tables/account"):
        for commit_file in (root / stream_dir / "progress/commits").iterdir():
            commit_file.unlink()
    streams = live_catalog.start_catalog_streams(
        stream, namespace, str(root), interval="1 second"
    )
    try:
        streams.catch_up()
        assert get_counts() == [1, 2, 0]
        feed.where("feed_offset >= 3").write.mode("append").parquet(landing_dir)
        streams.catch_up()
        assert get_counts() == [2, 4, 0]
    finally:
        streams.stop()
