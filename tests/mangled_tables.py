"""Generate deliberately corrupted copies of the input tables as synthetic test data.

Values are replaced with nulls, NaN, blank strings or a single hot value; arrays gain nulls and duplicates; JSON
documents have fields dropped or corrupted. Key columns are left unchanged.
"""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

CORRUPTION_RATE = 0.05

# Non-null columns per table. Rows that match on these columns are duplicates and remain so after corruption.
NON_NULL_COLUMNS = {
    "token_transfers": [
        "transaction_hash",
        "log_index",
        "block_date",
        "block_hash",
        "block_number",
        "block_timestamp",
        "token_address",
    ],
    "invocations": ["invocation_id", "req_time"],
    "pay_users": ["user_id"],
    "pay_transfers": ["transfer_id"],
    "finance_feed": ["feed_offset", "phase", "received_at"],
    "audit_files": ["file_id", "file_name", "delivered_at"],
    "intel_files": ["file_id", "kind", "fetched_at"],
    "csv_lines": ["line_id", "folder", "table_name", "file_name", "line_no"],
    "endpoint_events": ["event_id", "event_class"],
    "packages": ["package_name", "kind"],
    "patients": ["patient_id"],
    "articles": ["fetch_id", "url", "fetched_at"],
    "customer": ["c_custkey"],
    "supplier": ["s_suppkey"],
    "part": ["p_partkey"],
    "orders": ["o_orderkey"],
    "lineitem": ["l_orderkey"],
    "nation": ["n_nationkey", "n_name", "n_regionkey"],
    "region": ["r_regionkey", "r_name"],
}
# Fields that are non-null and unique within their array.
LIST_KEYS = {"build_id", "hadm_id", "seq_num"}


def write_mangled(source: Path, target: Path, seed: int = 0) -> None:
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        corrupted_rows = [
            _row(name, row, rows[len(rows) // 2], non_null_columns, seed)
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(corrupted_rows, table.schema),
            target / f"{name}.parquet",
        )


def write_empty(source: Path, target: Path) -> None:
    for name in NON_NULL_COLUMNS:
        pq.write_table(
            pq.read_schema(source / f"{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )


def _row(
    table_name: str, row: dict, hot_row: dict, non_null_columns: list[str], seed: int
) -> dict:
    row_key = (
        row["payload"]
        if table_name == "finance_feed"
        else [row[name] for name in non_null_columns]
    )
    rng = random.Random(f"{seed}{row_key}")

    def corrupt_column(name: str):
        value = row[name]
        if name in non_null_columns or value is None:
            return value
        if name == "line_text":
            return (
                ",".join(_mangle_field(field, rng) for field in value.split(","))
                if '"' not in value
                else value
            )
        if name == "payload" or (name == "body" and table_name != "articles"):
            return _document(value, rng)
        return (
            hot_row[name]
            if rng.random() < CORRUPTION_RATE
            else _mangle_value(value, rng)
        )

    return {name: corrupt_column(name) for name in row}


def _mangle_field(text: str, rng: random.Random) -> str:
    return (
        rng.choice(["", f'"{text}"', "1.5", "-7", "x,y"])
        if rng.random() < CORRUPTION_RATE / 2
        else text
    )


def _mangle_value(value, rng: random.Random):
    should_corrupt = rng.random() < CORRUPTION_RATE
    if isinstance(value, dict):
        return {
            name: item if name in LIST_KEYS else _mangle_value(item, rng)
            for name, item in value.items()
        }
    if isinstance(value, list):
        items = [_mangle_value(item, rng) for item in value]
        is_keyed = not items or any(
            isinstance(item, dict) and LIST_KEYS & set(item) for item in items
        )
        return (
            rng.choice([None, [], items if is_keyed else [None, *items, *items]])
            if should_corrupt
            else items
        )
    if should_corrupt and isinstance(value, str):
        return rng.choice([None, "", " \t", f" {value}\n", value.upper(), f"𝒜{value}"])
    if should_corrupt and isinstance(value, float):
        return rng.choice([None, float("nan"), float("inf"), -value])
    return None if should_corrupt else value


def _document(text: str, rng: random.Random) -> str:
    def corrupt_json(value):
        if rng.random() < CORRUPTION_RATE / 5:
            return rng.choice([None, "" if isinstance(value, str) else "garbled"])
        if isinstance(value, dict):
            return {
                name: corrupt_json(item)
                for name, item in value.items()
                if rng.random() > CORRUPTION_RATE / 10
            }
        return (
            [corrupt_json(item) for item in value] if isinstance(value, list) else value
        )

    try:
        return json.dumps(corrupt_json(json.loads(text))) + (
            "}" if rng.random() < CORRUPTION_RATE / 5 else ""
        )
    except ValueError:
        return text
