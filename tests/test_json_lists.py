"""Tests for the JSON array readers, using synthetic documents, some of them deliberately malformed."""

import gzip
import json
import random
from functools import wraps

from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from hopweave.sources import json_lists
from hopweave.sources.json_lists import read_json_lists, read_json_records
from tests.helpers import sorted_null_safe, rows

EDGE_CASE_STRINGS = [
    '"',
    "\\",
    '\\"',
    "{",
    "}",
    "[",
    "]",
    ",",
    '"Items": [',
    "\n",
    "é𝒜",
    "plain",
]


def random_json_value(rng: random.Random, depth: int):
    match rng.randrange(5 if depth else 3):
        case 0:
            return rng.choice([None, True, -1.5, 7])
        case 1 | 2:
            return "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(6)))
        case 3:
            return [random_json_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return {
        key: random_json_value(rng, depth - 1)
        for key in rng.sample(["Items", *EDGE_CASE_STRINGS], rng.randrange(5))
    }


def test_entries_are_independent_of_split_boundaries(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        }
    )
    rng = random.Random(3)
    arrays = {
        name: [random_json_value(rng, 3) for _ in range(size)]
        for name, size in {"a": 60, "b": 25, "c.gz": 9}.items()
    }
    envelope = {
        "before": [1, {"Items": [2]}],
        "note": '"Items": [3]',
        "Items": arrays["a"],
        "after": {"x": 1, "y": [4]},
    }
    (tmp_path / "a").write_text(json.dumps(envelope, ensure_ascii=False))
    (tmp_path / "b").write_text(
        " \n"
        + json.dumps({"Items": arrays["b"]}, indent=1).replace("Items", r"Items", 1)
    )
    (tmp_path / "c.gz").write_bytes(
        gzip.compress(json.dumps({"Items": arrays["c.gz"]}).encode())
    )
    (tmp_path / "none").write_text('{"Items": [ ]}')
    malformed = {
        "cut": '{"Items": [{}, {}, {"n"',
        "twice": '{"Items": [1]}' * 2,
        "bare": "[[1]]",
        "no": '{"Items": 1}',
    }
    for name, body in malformed.items():
        (tmp_path / name).write_text(body)

    entries, files = read_json_lists(spark, str(tmp_path), "Items")
    name = "substring_index(file_name, '/', -1)"
    result = [
        (file, record_no, json.loads(entry))
        for file, record_no, entry in rows(entries, name, "record_no", "entry")
    ]
    assert sorted_null_safe(result) == sorted_null_safe(
        (file, *entry) for file in arrays for entry in enumerate(arrays[file], 1)
    )
    assert dict(rows(files, name, "readable")) == dict.fromkeys(
        [*arrays, "none"], True
    ) | dict.fromkeys(malformed, False)


def test_large_file_is_split_into_small_chunks_across_tasks(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "2m"})
    count = 300_000
    staged = []
    original_stage = json_lists.stage
    monkeypatch.setattr(
        json_lists, "stage", lambda df: staged.append(original_stage(df)) or staged[-1]
    )
    records = [
        f'{{"n": {n}, "note": "{"x" * 100}"}}' if n != 5 else '{"n": oops}'
        for n in range(1, count + 1)
    ]
    file_size = (tmp_path / "large.json").write_text(
        f'{{"Items": [{", ".join(records)}]}}'
    )

    result = read_json_records(spark, str(tmp_path), "Items", "struct<n: int>")
    summary_exprs = (
        "count(*)",
        "count_if(record.n = record_no)",
        "collect_list(if(record IS NULL, record_no, NULL))",
    )
    assert rows(result, *summary_exprs) == [(count, count - 1, [5])]
    ((num_splits, max_chunk_size),) = rows(
        staged[0], "count(DISTINCT split)", "max(length(data))"
    )
    assert num_splits > 15 and max_chunk_size < file_size / 20


def test_arrow_batch_size_is_bounded_regardless_of_task_input_size(
    spark, tmp_path, monkeypatch
):
    original_arrow_udf, count = arrow_udf, 30_000

    def size_checked_udf(func, return_type):
        @wraps(func)
        def wrapper(*columns):
            if sum(column.nbytes for column in columns) > 8 << 20:
                raise ValueError("too large a batch")
            return func(*columns)

        return original_arrow_udf(wrapper, return_type)

    monkeypatch.setattr(F, "arrow_udf", size_checked_udf)
    document = json.dumps(
        {"Items": [{"n": n, "note": "x" * 1_000} for n in range(1, count + 1)]}
    )
    (tmp_path / "large.json.gz").write_bytes(gzip.compress(document.encode()))
    result = read_json_records(spark, str(tmp_path), "Items", "struct<n: int>")
    assert rows(result, "count(*)", "count_if(record.n = record_no)") == [
        (count, count)
    ]
