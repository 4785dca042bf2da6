"""The entries of a list inside JSON documents of any size, such as `{"Records": [...]}`, read in parallel.

Spark's JSON reader holds a whole document in one task. Here its text reader splits a file at every `{` instead, and
the fragments are packed into chunks. A chunk can't tell whether it starts inside a string, or how deeply nested, but it
can tell what it does to both, and running totals of that give every chunk its starting state.

Knowing its state, a chunk finds its cuts: the brackets of the document's own values, and the commas directly inside
them. The stretches between cuts are numbered through the file as slots. An inner slot is an entry, and the outer ones
together are the document's outline, which is parsed to see that it is sound and which slots the wanted list has.
"""

from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    collect_list,
    expr,
    inline,
    octet_length,
    sort_array,
    struct,
)

from hopweave.functions.nested import with_parsed_json
from hopweave.functions.text import trim
from hopweave.operators.joins import skew_join
from hopweave.operators.ordered import running_sum, with_running
from hopweave.plans.shipping import ship_package
from hopweave.plans.staging import stage
from hopweave.session import setting

# Maximum skeleton size. A file with more bytes outside its top-level arrays and objects is treated as unreadable.
OUTLINE_BYTES = 64 << 20
# Approximate Arrow batch size, kept small because the Python worker holds several copies of each batch.
BATCH_BYTES = 2 << 20

_CHUNK_KEYS = ["file", "split", "chunk"]
_CHUNK_SCHEMA = "file string, split bigint, chunk bigint, data binary, quotes bigint, descents array<bigint>"
_SEGMENTS_DDL = "array<struct<place: bigint, inner: boolean, text: binary>>"
_SEGMENT_TYPE = pa.struct(
    [("place", pa.int64()), ("inner", pa.bool_()), ("text", pa.binary())]
)
_SPLIT_CHUNK_TYPE = pa.struct(
    [
        ("cuts", pa.int64()),
        ("rims", pa.list_(_SEGMENT_TYPE)),
        ("entries", pa.list_(_SEGMENT_TYPE)),
    ]
)

_IS_STRUCTURAL_CHAR = bytes(byte in b'"{}[],' for byte in range(256))
_DEPTH_DELTA = np.array([(byte in b"{[") - (byte in b"}]") for byte in range(256)])


class JsonLists(NamedTuple):
    """The `entries` (`file_name`, `record_no`, `entry`), and all `files` (`file_name`, `modified_at`, `readable`)."""

    entries: DataFrame
    files: DataFrame


def read_json_records(
    spark: SparkSession, path: str, field: str, schema: str
) -> DataFrame:
    """Parse the array `field` of every JSON file under `path` into `file_name`, `record_no` and `record`.

    An entry that is malformed or doesn't match `schema` becomes null without affecting the others.
    """
    return with_parsed_json(
        read_json_lists(spark, path, field).entries, "entry", schema, "record"
    ).drop("entry")


def read_json_lists(spark: SparkSession, path: str, field: str) -> JsonLists:
    """Read each entry of the top-level array `field` as raw JSON, numbered from 1 within its file.

    A task processes about `BATCH_BYTES` or one entry at a time. Large files span many tasks unless their compression is
    non-splittable. A file that is truncated, isn't a single object or lacks the array is unreadable and has no entries.
    """
    ship_package(spark)
    fragments = spark.read.text(path, lineSep="{", recursiveFileLookup=True)
    fragments = fragments.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "binary(value)"
    )
    with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)):
        chunks = stage(fragments.mapInArrow(_build_chunks, _CHUNK_SCHEMA))
        chunks = chunks.join(stage(_starting_states(chunks.drop("data"))), _CHUNK_KEYS)
        parsed_chunks = stage(
            chunks.select(*_CHUNK_KEYS, _split_chunk().alias("found")).select(
                *_CHUNK_KEYS, "found.*"
            )
        )

    prefix_sums = {"earlier_cuts": running_sum("cuts").before_row()}
    offsets = stage(
        with_running(
            parsed_chunks.select(*_CHUNK_KEYS, "cuts"),
            prefix_sums,
            order=_CHUNK_KEYS[1:],
            by=["file"],
        ).drop("cuts")
    )

    def explode_segments(column: str) -> DataFrame:
        segments = parsed_chunks.join(offsets, _CHUNK_KEYS).select(
            *_CHUNK_KEYS, "earlier_cuts", inline(column)
        )
        return segments.withColumn("slot", expr("nvl(earlier_cuts, 0) + place"))

    merged_segments = stage(
        explode_segments("rims")
        .groupBy("file", "slot", "inner")
        .agg(_concat_in_order(*_CHUNK_KEYS[1:]))
    )
    spans = stage(_list_spans(merged_segments.where("NOT inner"), field))
    unsplit_entries = explode_segments("entries")
    all_entries = unsplit_entries.selectExpr(
        "file", "slot", "string(text) AS text"
    ).union(merged_segments.where("inner").drop("inner"))

    listing = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    listing = listing.selectExpr(
        "_metadata.file_path AS file",
        "path AS file_name",
        "modificationTime AS modified_at",
    )
    files = stage(listing.join(spans, "file", "left"))
    array_entries = (
        skew_join(all_entries, files, "file")
        .where("slot > opens AND slot < closes")
        .where(trim("text") != "")
    )
    return JsonLists(
        array_entries.selectExpr(
            "file_name", "slot - opens AS record_no", "text AS entry"
        ),
        files.selectExpr("file_name", "modified_at", "opens IS NOT NULL AS readable"),
    )


def _starting_states(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's initial `in_string` and `depth`, offsetting depth for the `{` prepended to the first chunk."""
    in_string = "int(nvl(earlier_quotes, 0) % 2)"
    running_totals = with_running(
        chunks,
        {"earlier_quotes": running_sum("quotes").before_row()},
        {"earlier_descent": running_sum(f"descents[{in_string}]").before_row()},
        order=_CHUNK_KEYS[1:],
        by=["file"],
    )
    return running_totals.selectExpr(
        *_CHUNK_KEYS,
        f"{in_string} AS in_string",
        "nvl(earlier_descent, 0) - 1 AS depth",
    )


def _list_spans(outer_segments: DataFrame, field: str) -> DataFrame:
    """Return the start and end slots (`opens`, `closes`) of the array `field` in each file.

    Each array in the skeleton gets its start and end slots in place of its entries, so the result parses as JSON.
    """
    sizes = outer_segments.groupBy("file").agg(
        F.sum(octet_length("text")).alias("size")
    )
    eligible_segments = skew_join(
        outer_segments, sizes.where(f"size <= {OUTLINE_BYTES}"), "file", "left_semi"
    )
    end_slot_sql = "if(startswith(text, ']'), ',' || slot, '')"
    start_slot_sql = "if(endswith(text, '['), string(slot), '')"
    labelled_segments = eligible_segments.withColumn(
        "text", expr(f"{end_slot_sql} || text || {start_slot_sql}")
    )
    skeletons = (
        labelled_segments.groupBy("file")
        .agg(_concat_in_order("slot"))
        .withColumn("text", expr("substring(text, 2)"))
    )
    documents = with_parsed_json(skeletons, "text", f"struct<`{field}`: array<bigint>>")
    return documents.selectExpr(
        "file", f"document.`{field}`[0] AS opens", f"document.`{field}`[1] AS closes"
    )


def _concat_in_order(*order: str) -> Column:
    sorted_segments = sort_array(
        collect_list(struct(*order, expr("string(text) AS text")))
    )
    return array_join(sorted_segments["text"], "").alias("text")


def _build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive fragments of the same file split into chunks.

    Each chunk records its quote count and its net depth change when starting outside or inside a string (`descents`).
    """
    chunk_ids = count()
    for batch in filter(len, batches):
        files, splits, fragments = batch.columns
        is_new_split = pc.or_(
            pc.not_equal(files[1:], files[:-1]), pc.not_equal(splits[1:], splits[:-1])
        )
        chunks = []
        for start, end in pairwise(
            [
                0,
                *(i + 1 for i in pc.indices_nonzero(is_new_split).to_pylist()),
                len(batch),
            ]
        ):
            data = b"{".join([b"", *fragments[start:end].to_pylist()])
            _, chars, quote_counts = _find_structural_chars(data)
            depth_deltas = [
                int(_DEPTH_DELTA[chars[quote_counts % 2 == in_string]].sum())
                for in_string in (0, 1)
            ]
            chunks.append(
                (
                    files[start].as_py(),
                    splits[start].as_py(),
                    next(chunk_ids),
                    data,
                    int(quote_counts[-1]),
                    depth_deltas,
                )
            )
        yield pa.record_batch(
            list(map(pa.array, zip(*chunks, strict=True))),
            [*_CHUNK_KEYS, "data", "quotes", "descents"],
        )


def _split_chunk() -> Column:
    """Split a chunk, returning its delimiter count (`cuts`), complete `entries`, and partial or outer segments (`rims`)."""

    def split_segments(
        data: bytes, in_string: int, depth: int
    ) -> tuple[int, list[tuple], list[tuple]]:
        offsets, chars, quote_counts = _find_structural_chars(data)
        is_unquoted = quote_counts % 2 == in_string
        offsets = offsets[is_unquoted]
        chars = chars[is_unquoted]
        depth_after = depth + np.cumsum(_DEPTH_DELTA[chars])
        depth_before = depth_after - _DEPTH_DELTA[chars]
        is_delimiter = (depth_before + depth_after == 3) | (
            (chars == ord(",")) & (depth_after == 2)
        )
        offsets = offsets[is_delimiter]
        starts_entry = depth_after[is_delimiter] == 2
        ends_entry = depth_before[is_delimiter] == 2
        starts = [0, *(offsets + starts_entry).tolist()]
        ends = [*(offsets + 1 - ends_entry).tolist(), len(data)]
        boundary_segments, entries = [], []
        for index, is_inner in enumerate([depth >= 2, *starts_entry.tolist()]):
            target = (
                entries if is_inner and 0 < index < len(offsets) else boundary_segments
            )
            target.append((index, is_inner, data[starts[index] : ends[index]]))
        return len(offsets), boundary_segments, entries

    def split_chunks(data: pa.Array, in_string: pa.Array, depth: pa.Array) -> pa.Array:
        results = list(
            map(
                split_segments,
                data.to_pylist(),
                in_string.to_pylist(),
                depth.to_pylist(),
            )
        )
        return pa.array(results, _SPLIT_CHUNK_TYPE)

    return arrow_udf(
        split_chunks, f"cuts bigint, rims {_SEGMENTS_DDL}, entries {_SEGMENTS_DDL}"
    )("data", "in_string", "depth")


def _find_structural_chars(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offset, byte value and cumulative quote count of each bracket, comma and unescaped quote."""
    masked_data = data.replace(b"\\\\", b"__").replace(b'\\"', b"__")
    offsets = np.flatnonzero(
        np.frombuffer(masked_data.translate(_IS_STRUCTURAL_CHAR), bool)
    )
    chars = np.frombuffer(masked_data, np.uint8)[offsets]
    return offsets, chars, np.cumsum(chars == ord('"'))
