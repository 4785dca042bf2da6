"""Tests for the threat intelligence jobs. All pulses, IP addresses and domains are synthetic."""

import json
from unittest.mock import Mock

import pytest

from hopweave import TableStore
from hopweave.domains.threats import (
    edits,
    feeds,
    imports,
    malware_events,
    reports,
    subscriptions,
)
from hopweave.domains.vulnerabilities.feed import load_cves
from hopweave.sinks.catalog import create_scratch_namespace
from tests.helpers import files_by_partition, rows, utc, values


def day(day_of_month: int):
    return utc(f"2025-01-{day_of_month:02d}")


def pulse(pulse_id: str, *indicator_ids: int, **fields) -> dict:
    indicators = [
        {"id": n, "indicator": f"i{n}", "type": "domain", "is_active": 0}
        for n in indicator_ids
    ]
    return {
        "id": pulse_id,
        "name": pulse_id,
        "public": 1,
        "indicators": indicators,
        **fields,
    }


def event(action: str, object_type: str, object_id: str, created: int) -> dict:
    return {
        "action": action,
        "object_type": object_type,
        "object_id": object_id,
        "created": day(created).isoformat(),
    }


@pytest.fixture
def downloads(frame):
    """Return a factory that builds downloads from (file_id, kind, subject, body), using file_id as the fetch day."""

    def build_downloads(*files):
        records = [
            (
                *file[:3],
                day(file[0]),
                file[3] if isinstance(file[3], str) else json.dumps(file[3]),
            )
            for file in files
        ]
        return frame(
            "file_id bigint, kind string, subject string, fetched_at timestamp, body string",
            records,
        )

    return build_downloads


def test_incremental_import_matches_single_batch_import(spark, downloads, store):
    files = downloads(
        (1, "pulse", None, pulse("a", 1, 2, revision=2)),
        (2, "pulse", None, pulse("b", 2, None)),
        (3, "pulse", None, pulse("a", 2, 3, revision=1)),
        (4, "pulse", None, '{"id": "cut'),
    )
    single_batch_store = TableStore.scratch(spark, "test")
    imports.import_pulses(files, single_batch_store)
    for batch in (files.where("file_id <= 2"), files):
        imports.import_pulses(batch, store)

    def collect_tables(table_store: TableStore) -> dict:
        upserted = {
            name: imports.read_upserted_table(table_store, name)
            for name in ("pulse", "indicator")
        }
        return {
            name: rows(upserted.get(name, table_store[name]))
            for name in table_store.names()
        }

    assert collect_tables(store) == collect_tables(single_batch_store)
    assert rows(
        imports.summarize_imported_pulses(store), "pulse_id", "revision", "indicators"
    ) == [("a", 1, 3)]
    assert rows(store["bad_files"]) == [
        (2, None, "missing_field"),
        (4, None, "unreadable"),
    ]


def test_dictionary_ids_are_stable_across_imports(downloads, store):
    imports.import_dictionaries(
        downloads((1, "pulse", None, pulse("a", tags=["m", None], groups=[7]))), store
    )
    before = dict(rows(store["tags"]))
    imports.import_dictionaries(
        downloads((2, "pulse", None, pulse("b", tags=["A", "m", "m"], groups=["7"]))),
        store,
    )
    after = dict(rows(store["tags"]))
    assert after["m"] == before["m"] != after["A"]
    assert rows(
        imports.read_dictionary_links(store).where("pulse_id = 'b'"), "entry", "pulses"
    ) == [
        ("7", 2),
        ("A", 1),
        ("m", 2),
    ]


def test_late_event_is_counted_but_does_not_override_newer_state(spark, downloads):
    log = downloads(
        (1, "pulse", None, pulse("a", author_name="Ada")),
        (2, "event", None, event("unsubscribe", "user", "ADA", created=9)),
        (3, "event", None, event("subscribe", "pulse", "a", created=5)),
        (4, "pulse", None, pulse("b", author_name="ada")),
        (5, "event", None, event("mute", "pulse", "a", created=20)),
        (6, "event", None, event("subscribe", "group", "a", created=20)),
    )
    namespace = create_scratch_namespace(spark, "test")
    for max_file_id in (2, 6, 6):
        subscriptions.sync_subscriptions(
            log.where(f"file_id <= {max_file_id}"), namespace
        )
    assert rows(
        subscriptions.read_synced_pulses(spark, namespace),
        "pulse_id",
        "stored",
        "events",
        "decided_at",
    ) == [
        ("a", False, 2, day(9)),
        ("b", False, 1, day(9)),
    ]
    ignored = rows(spark.table(f"{namespace}.ignored_events"), "file_id", "reason")
    assert ignored == [(5, "unknown_action"), (6, "unknown_object_type")]


def test_sync_skips_unaffected_partitions_and_recovers_from_failure_before_checkpoint(
    spark, downloads, monkeypatch
):
    pulses = [
        (file_id, "pulse", None, pulse(f"p{file_id}")) for file_id in range(1, 21)
    ]
    log = downloads(
        *pulses, (21, "event", None, event("unsubscribe", "pulse", "p3", created=9))
    )
    namespace = create_scratch_namespace(spark, "test")
    subscriptions.sync_subscriptions(log.where("file_id <= 20"), namespace, parts=4)
    before = files_by_partition(spark, f"{namespace}.pulse")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(
            subscriptions, "insert", Mock(side_effect=RuntimeError("power cut"))
        )
        subscriptions.sync_subscriptions(log, namespace)
    subscriptions.sync_subscriptions(log, namespace)
    assert (
        len(before.items() & files_by_partition(spark, f"{namespace}.pulse").items())
        == 3
    )
    synced = subscriptions.read_synced_pulses(spark, namespace)
    assert rows(synced.groupBy("stored", "events").count()) == [
        (False, 1, 1),
        (True, 0, 19),
    ]


def test_ip_addresses_expire_and_reactivate(downloads, store):
    def apply_feed(file_id: int, body: str) -> list[tuple]:
        feeds.replace_ip_sets(downloads((file_id, "ip_feed", "f", body)), store)
        return rows(
            feeds.read_feed_addresses(store),
            "indicator",
            "title",
            "expiration",
            "added_at",
        )

    apply_feed(1, "# list\r\n10.0.0.1\r\n 10.0.0.2\n10.0.0.02\n10.0.0.256")
    assert apply_feed(2, "10.0.0.2") == [
        ("10.0.0.1", "Expired", day(2), day(1)),
        ("10.0.0.2", "", None, day(1)),
    ]
    expected = [("10.0.0.1", "", None, day(1)), ("10.0.0.2", "Expired", day(3), day(1))]
    assert apply_feed(3, "10.0.0.1") == apply_feed(3, "10.0.0.1") == expected
    assert rows(store["invalid_lines"], "line_no", "line") == [
        (4, "10.0.0.02"),
        (5, "10.0.0.256"),
    ]


def test_domain_feed_load_is_idempotent(downloads, store):
    files = downloads(
        (1, "domain_feed", "Bot", " \n"),
        (2, "domain_feed", "Bot", "a.test"),
        (3, "domain_feed", "Bot", "A.test\na.test"),
    )
    for max_file_id in (2, 3, 3):
        feeds.extend_family_pulses(files.where(f"file_id <= {max_file_id}"), store)
    actual = rows(
        feeds.read_family_domains(store), "indicator", "added_at", "pulse_created_at"
    )
    assert actual == [("A.test", day(3), day(2)), ("a.test", day(2), day(2))]


def test_only_future_expiration_reactivates_indicator(downloads, store):
    changes = [
        {"indicator": "i1", "expiration": "2025-01-09"},
        {"indicator": "i2", "expiration": "2025-01-01"},
        {"indicator": "new"},
    ]
    files = downloads(
        (1, "pulse", None, pulse("a", 1, 2)),
        (2, "edit", "a", {"indicators": changes}),
        (3, "edit", "unknown", {"indicators": changes[:1]}),
    )
    initialize = edits.start_from_pulses
    apply_edits = edits.apply_edits
    for step in (initialize, apply_edits, initialize, apply_edits, apply_edits):
        step(files, store)
    actual = rows(
        edits.read_edited_indicators(store), "indicator", "is_active", "title", "edits"
    )
    assert actual == [
        ("i1", True, None, 1),
        ("i2", False, None, 1),
        ("new", True, "", 1),
    ]
    assert values(store["unknown_pulse_edits"], "pulse_id") == ["unknown"]


def test_search_matches_literally_and_paginates(downloads):
    names = ["a.c", "abc", "xA.Cx", "a.c too"]
    files = downloads(
        *[
            (n, "pulse", None, pulse(name, n, modified=day(n).isoformat()))
            for n, name in enumerate(names, 1)
        ]
    )
    assert rows(
        reports.search_pulses(files, "A.c", 2, 2), "pulse_id", "place", "matches"
    ) == [("xA.Cx", 2, 3)]
    assert values(
        reports.export_indicators(files, since="2025-01-03"), "indicator"
    ) == ["i3", "i4"]
    assert rows(reports.export_indicators(files, types=["URL"])) == []


def test_unreadable_files_are_reported(downloads, store):
    files = downloads(
        (1, "malware_event", "u", "{"),
        (2, "malware_event", "u", {}),
        (3, "cve", None, "[]"),
    )
    malware_events.convert_events(files, store)
    load_cves(files, store)
    assert rows(store["skipped_files"]) == [(1, "unreadable"), (2, "no_event")]
    assert (rows(store["unreadable_files"]), rows(store["cve"])) == ([(3,)], [])
