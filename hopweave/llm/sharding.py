"""Size-bounded sharding using extendible hashing (Fagin et al., 1979).

A shard holds the rows whose hash starts with its prefix. Only a bucket over the byte limit is split, on one more bit,
so when a corpus grows, every shard that still fits keeps its name and its rows. The directory is a regular DataFrame,
so the number of shards is unbounded and nothing is collected to the driver.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    overlay,
    pmod,
    regexp_extract,
    rpad,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from hopweave.llm.columns import unused_column_name
from hopweave.operators.dedup import union_all
from hopweave.operators.joins import skew_join
from hopweave.operators.ordered import number_rows
from hopweave.plans.staging import stage

SHARD_BYTES = 16 << 20

# A prefix of this many bits, plus a leading sentinel bit that marks its length, still fits a positive 64-bit integer.
_HASH_BITS = 62


class ShardDirectory(NamedTuple):
    """A table of 2 ** `global_depth` slots, each a hash prefix, for shards of at most `shard_bytes`.

    Each `slot` maps to a `bucket` with a prefix of `depth` bits. Shallower buckets span several slots and deeper ones
    share a slot, so one deep bucket doesn't double the table. A bucket `overflows` if the rows of a single hash value
    exceed the limit.
    """

    slots: DataFrame
    global_depth: int
    shard_bytes: int


def build_directory(
    docs: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    key: str = "doc_id",
    text: str = "text",
) -> ShardDirectory:
    """Split buckets until each holds at most `shard_bytes` of UTF-8 text, or all its bytes come from one hash value.

    The hash covers key and text, including nulls, so a hot key or a heavily duplicated text is spread across buckets.
    Empty input produces a directory with one bucket.
    """
    if shard_bytes < 1:
        raise ValueError("shard_bytes must be at least 1")
    sizes = stage(
        docs.select(
            _shard_hash(key, text).alias("hash"), _text_bytes(text).alias("size")
        ).where("size > 0")
    )
    oversized = _find_oversized_buckets(sizes, shard_bytes)
    children = oversized.where("divisible").selectExpr(
        "explode(array(2 * bucket, 2 * bucket + 1))", "depth + 1"
    )
    buckets = (
        docs.sparkSession.range(1)
        .selectExpr("1L AS bucket", "0 AS depth")
        .union(children)
    )
    leaves = buckets.join(oversized, ["bucket", "depth"], "left").where(
        "divisible IS NOT TRUE"
    )
    leaves = stage(
        leaves.selectExpr("bucket", "depth", "size IS NOT NULL AS overflows")
    )

    global_depth = (leaves.count() - 1).bit_length()
    pad_bits, excess_bits = (
        f"greatest({bits}, 0)"
        for bits in (f"{global_depth} - depth", f"depth - {global_depth}")
    )
    start = f"shiftright(shiftleft(bucket, {pad_bits}), {excess_bits})"
    slots = leaves.selectExpr(
        f"explode(sequence({start}, {start} + shiftleft(1L, {pad_bits}) - 1)) AS slot",
        "*",
    )
    return ShardDirectory(stage(slots), global_depth, shard_bytes)


def assign_shards(
    docs: DataFrame, directory: ShardDirectory, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8 size of the text, 0 for null), `shard` and `shard_depth` (its prefix length in bits).

    A shard is named `s` plus its prefix in binary, and stays within the directory's limit unless it holds a single
    oversized text. Rows with the same key and text have the same hash and can't be split; if they exceed the limit
    they spill into overflow pages, named like `s01-2`. Empty input returns an empty DataFrame.
    """
    row_hash = _shard_hash(key, text)
    size = _text_bytes(text)
    entry_col = unused_column_name(docs, "bucket")
    copy_col = unused_column_name(docs, "copy_no")
    entry = col(entry_col)
    slot = shiftright(row_hash, _HASH_BITS - directory.global_depth)
    prefix = call_function("shiftright", row_hash, _HASH_BITS - entry["depth"])
    entries = directory.slots.select(struct("*").alias(entry_col))
    joined = skew_join(
        docs, entries, (slot == entry["slot"]) & (prefix == entry["bucket"]), "left"
    )

    page = lit(None)
    if not directory.slots.where("overflows").isEmpty():
        is_overflow = entry["overflows"] & (size > 0)
        # Order among duplicates is arbitrary; a sort key lets a heavily duplicated row be numbered by many tasks.
        duplicates = joined.where(is_overflow).select(
            struct("*"), row_hash, monotonically_increasing_id()
        )
        numbered = number_rows(
            stage(duplicates.toDF("row", "hash", "place")),
            copy_col,
            ["place"],
            by=["hash"],
            first=0,
        )
        joined = joined.where(~is_overflow).unionByName(
            numbered.select("row.*", copy_col), allowMissingColumns=True
        )
        rows_per_page = greatest(
            floor(try_divide(lit(directory.shard_bytes), size)), lit(1)
        )
        page = nullif(floor(col(copy_col) / rows_per_page), lit(0))
    shard = concat_ws(
        "-", overlay(F.bin(entry["bucket"]), lit("s"), 1), page.cast("string")
    )
    return joined.withColumns(
        {"n_bytes": size, "shard": shard, "shard_depth": entry["depth"]}
    ).drop(entry_col, copy_col)


def write_shards(sharded: DataFrame, directory: ShardDirectory, path: str) -> DataFrame:
    """Write the output of `assign_shards` to the new folder `path`, one Parquet file per shard, and read it back.

    There is one partition per directory slot, so each task writes about one shard regardless of corpus size.
    Overflow pages go to the partitions that follow their bucket's partition.
    """
    depth = directory.global_depth
    bits, page = (
        concat(lit("0"), regexp_extract("shard", "s([01]*)-?(.*)", group))
        for group in (1, 2)
    )
    slot = conv(rpad(bits, depth + 1, "0"), 2, 10).cast("bigint")
    partition_id = pmod(slot + page.cast("bigint"), 1 << depth).cast("int")
    sharded.repartitionById(1 << depth, partition_id).write.partitionBy(
        "shard"
    ).parquet(path, compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def _shard_hash(key: str, text: str) -> Column:
    """Return the hash with a leading sentinel bit, so each prefix has a unique id and bucket b splits to 2b, 2b + 1."""
    return shiftrightunsigned(xxhash64(key, text), 64 - _HASH_BITS) + (1 << _HASH_BITS)


def _text_bytes(text: str) -> Column:
    return coalesce(octet_length(text), lit(0)).cast("bigint")


def _find_oversized_buckets(sizes: DataFrame, shard_bytes: int) -> DataFrame:
    """Return each `bucket` at any `depth` whose `size` exceeds the limit, marked `divisible` if it has several hashes.

    Each pass aggregates rows by as many additional hash bits as the largest bucket is likely to need, then rolls the
    sums up to all shorter prefixes, making several splits at once. Only rows in buckets that are still oversized are
    carried into the next pass.
    """
    aggs = [
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
        F.sum("size").alias("size"),
    ]
    results = []
    depth = -1
    max_size = sizes.agg(F.sum("size")).first()[0] or 1
    while max_size:
        min_depth = depth + 1
        depth = min(depth + (max_size // shard_bytes).bit_length() + 3, _HASH_BITS)
        cell = shiftright("hash", _HASH_BITS - depth)
        rows = sizes.select(cell, "hash", "hash", "size").toDF(
            "cell", "least", "greatest", "size"
        )
        cells = (
            rows.groupBy("cell")
            .agg(*aggs)
            .selectExpr("*", f"explode(sequence({min_depth}, {depth})) AS depth")
        )
        buckets = cells.groupBy(
            expr(f"shiftright(cell, {depth} - depth) AS bucket"), "depth"
        ).agg(*aggs)
        oversized = buckets.where(col("size") > shard_bytes)
        results.append(
            stage(
                oversized.selectExpr(
                    "bucket", "depth", "size", "least != greatest AS divisible"
                )
            )
        )
        to_split = results[-1].where(f"divisible AND depth = {depth}")
        if max_size := to_split.agg(F.max("size")).first()[0]:
            sizes = stage(
                skew_join(
                    sizes, to_split.select("bucket"), cell == col("bucket"), "left_semi"
                )
            )
    return union_all(results)
