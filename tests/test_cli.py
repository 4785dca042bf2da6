"""Tests for the CLI commands, using synthetic input files."""

import json

import pytest

from hopweave.cli import main
from hopweave.domains.exports.load import build_load_report
from hopweave.domains.threats.imports import read_upserted_table
from tests.helpers import rows, values


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    return source_dir


def test_lists_and_runs_queries(spark, data_dir, tmp_path, capsys):
    main(["list"])
    assert "call_pagerank" in capsys.readouterr().out
    main(
        [
            "run-query",
            "--name",
            "network_element_counts",
            "--data",
            data_dir,
            "--output",
            f"{tmp_path}/counts",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 4
    with pytest.raises(SystemExit, match="unknown query"):
        main(["run-query", "--name", "nothing", "--data", data_dir])


def test_loads_csv_exports_and_drops_tables(source, store):
    (source / "cloud").mkdir()
    (source / "cloud/Roles.csv").write_text("role_id,name\n1,old\n1,new\n2,\nx,bad\n")
    (source / "cloud/Notes.csv").write_text("note\nhello\n")
    main(["load-csv", "--source", str(source), "--output", store.root])
    assert rows(store["cloud.Roles"]) == [(1, "new"), (2, None)]
    assert rows(store["quarantine"], "line_text", "reason") == [
        ("hello", "undeclared_table"),
        ("x,bad", "unreadable_field"),
    ]
    assert rows(build_load_report(store)) == [
        ("cloud", "Notes", 1, 1, 0, 0, 0),
        ("cloud", "Roles", 4, 1, 1, 2, 1),
    ]
    main(["drop-tables", "--output", store.root])
    assert store.names() == []


def test_convert_csv_is_idempotent(source, store, capsys):
    (source / "parts.csv").write_text("id\n1\n2\n")
    for _ in range(2):
        main(["convert-csv", "--source", str(source), "--output", store.root])
    main(["count-rows", "--output", store.root])
    assert "|parts|2|" in capsys.readouterr().out.replace(" ", "")


def test_loads_audit_logs_from_files(source, store):
    (source / "log.json").write_text(
        json.dumps({"Records": [{"eventID": "e1"}]}, indent=1)
    )
    main(["load-audit-logs", "--source", str(source), "--output", store.root])
    assert values(store["event"], "event_id") == ["e1"]


def test_import_pulses_upserts_latest_record(source, store):
    for name in ("first", "second"):
        (source / "pulse.json").write_text(
            json.dumps({"id": "p", "name": name, "public": 0})
        )
        main(["import-pulses", "--source", str(source), "--output", store.root])
    assert rows(read_upserted_table(store, "pulse"), "pulse_id", "name") == [
        ("p", "second")
    ]


def test_import_pulses_is_idempotent(source, store):
    (source / "good.json").write_text(json.dumps({"id": "p", "name": "n", "public": 0}))
    # Synthetic test file with deliberately truncated JSON.
    (source / "bad.json").write_text('{"id": ')
    snapshots = []
    for _ in range(2):
        main(["import-pulses", "--source", str(source), "--output", store.root])
        snapshots.append({name: rows(store[name]) for name in store.names()})
    assert snapshots[0] == snapshots[1]
    assert rows(store["bad_files"], "right(file_name, 8)", "reason") == [
        ("bad.json", "unreadable")
    ]


def test_finds_fraud_suspects_from_raw_tables(frame, source, store):
    cardholders = [(n, n, [{"card_id": 7}]) for n in (1, 2, 3)]
    frame(
        "user_id bigint, fraud_money_transfer int, cards array<struct<card_id: bigint>>",
        cardholders,
    ).write.parquet(f"{source}/u")
    frame("from_user_id bigint, to_user_id bigint", [(2, 1)]).write.parquet(
        f"{source}/t"
    )
    main(
        [
            "find-fraud-suspects",
            "--users",
            f"{source}/u",
            "--transfers",
            f"{source}/t",
            "--output",
            store.root,
        ]
    )
    assert (
        values(store["suspect"], "user_id"),
        values(store["confirmed"], "user_id"),
    ) == ([2], [1])
