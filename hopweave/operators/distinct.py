"""Exact counts of distinct two-hop neighbours, without materialising every (source, endpoint) pair."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_list,
    collect_set,
    dense_rank,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    rank,
    row_number,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from hopweave.operators.dedup import union_all
from hopweave.operators.joins import skew_join, with_counts
from hopweave.operators.ordered import running_sum, with_running
from hopweave.plans.shipping import ship_package
from hopweave.plans.staging import materialise_with_metric, stage, stage_and_release

# An intermediate vertex is a hub if its endpoint list takes more than this many machine words, at one per endpoint.
HUB_WORDS = 100
# Approximate limits on the endpoints that a task unions at a time and on the endpoints listed in one row.
ENDS_PER_TILE = 1 << 23
ENDS_PER_LIST = 10_000

# A task's overhead per class of sources, measured in endpoints.
_CLASS_COST = 100
# Each batch shuffles about this many endpoints per input row.
_ENDPOINTS_PER_INPUT_ROW = 4
# Within a block, an `owner` ID packs a core index and, in these low bits, a class index (0 for the core itself).
_CLASS_BITS = 32

_BLOCK_KEYS = ["slices", "block"]


def count_two_hop_endpoints(
    first: DataFrame,
    second: DataFrame,
    ends: Mapping[str, str] | None = None,
    with_paths: bool = False,
) -> DataFrame:
    """Count the distinct `dst` reachable from each `src` through `first` (src, via) and `second` (via, dst), as `ends`.

    To count several columns of `second` at once, map each output name to its input column in `ends`. `with_paths` adds
    each source's number of distinct intermediate vertices (`middles`) and each count including duplicates
    (`<name>_paths`), and also keeps sources that reach no endpoint.

    Endpoints must be integers. Sources with the same intermediate vertices form a `class`, and the hubs among those
    vertices are its `core`. Classes are packed into blocks of equal cost. Each block receives the endpoint list of an
    intermediate vertex once, however many of its sources share it, unions the endpoints of each core once, and returns
    only counts. Blocks whose classes reach too many endpoints for one task are partitioned into `slices` by endpoint.
    The lists are shuffled in batches to keep disk usage proportional to the input. `second` is read twice, so
    materialise it first if it is expensive to compute.
    """
    ship_package(first.sparkSession)
    ends = ends or {"ends": "dst"}
    names = list(ends)
    path_cols = [f"{name}_paths" for name in ends if with_paths]
    second = (
        second.select("via", *ends.values())
        .toDF("via", *names)
        .dropna(subset="via")
        .dropna("all", subset=names)
    )
    fanout, num_endpoints, int_cols = _compute_fanout(second, names)
    edges = first.select("src", "via").distinct()
    fanout = fanout.select("via", "size", *path_cols)
    edges = (
        with_counts(edges, fanout, "via")
        if with_paths
        else skew_join(edges, fanout, "via")
    )
    edges, (num_edges, cost) = materialise_with_metric(
        stage_and_release, edges, expr("array(count(*), nvl(sum(size), 0))")
    )

    path_aggs = (
        {"middles": F.count("via"), **{name: F.sum(name) for name in path_cols}}
        if with_paths
        else {}
    )
    sources = edges.groupBy("src").agg(
        set_digest("via").alias("class"),
        set_digest("via", where=f"size > {HUB_WORDS}").alias("core"),
        expr(f"sum(if(size > {HUB_WORDS}, size, 0)) AS core_work"),
        expr(f"sum(if(size > {HUB_WORDS}, 0, size)) AS own_work"),
        F.min("via").alias("least_via"),
        *[agg.alias(name) for name, agg in path_aggs.items()],
    )
    sources = stage(sources)
    classes = stage(
        _assign_blocks(sources.dropna(subset="src"), cost + _CLASS_COST * num_edges)
    )
    requests, shuffle_size = materialise_with_metric(
        stage_and_release, _build_requests(edges, classes), expr("nvl(sum(size), 0)")
    )
    casts = {
        name: col(name).cast("int") if name in int_cols else _as_bigint(second, name)
        for name in names
    }
    endpoint_lists = stage_and_release(
        _build_endpoint_lists(second.withColumns(casts), names, requests)
    )

    num_batches = (
        shuffle_size
        // max(_ENDPOINTS_PER_INPUT_ROW * (num_edges + num_endpoints), ENDS_PER_TILE)
        + 1
    )
    # Each batch shuffles the lists of a single column, so task memory doesn't grow with the number of columns.
    batch_counts = [
        stage_and_release(
            _count_tiles(
                requests.where(f"block % {num_batches} = {batch}"), endpoint_lists, name
            )
        )
        for name in names
        for batch in range(num_batches)
    ]
    counts = union_all(batch_counts).groupBy(*_BLOCK_KEYS, "owner").sum(*names)
    for owner_col, suffix in (("core_owner", "shared"), ("owner", "added")):
        owner_counts = counts.toDF(
            *_BLOCK_KEYS, owner_col, *[f"{name}_{suffix}" for name in names]
        )
        classes = with_counts(classes, owner_counts, [*_BLOCK_KEYS, owner_col])
    class_counts = classes.selectExpr(
        "class", *[f"{name}_shared + {name}_added AS {name}" for name in names]
    )
    return with_counts(sources, class_counts, "class").select("src", *names, *path_aggs)


def set_digest(column: str, where: str = "true") -> Column:
    """Aggregate a group's values, which must be distinct, into a set fingerprint of two independent 64-bit hashes."""
    return struct(
        *[
            expr(f"bit_xor(if({where}, xxhash64({seed}, {column}), 0))")
            for seed in (0, 1)
        ]
    )


def _compute_fanout(
    second: DataFrame, names: Sequence[str]
) -> tuple[DataFrame, int, list[str]]:
    """Return `<name>_paths` and their maximum (`size`) per `via`, the total size, and the columns that fit an int."""
    counts = second.groupBy("via").agg(
        array_max(array(*map(F.count, names))).alias("size"),
        *[F.count(name).alias(f"{name}_paths") for name in names],
        *[
            expr(f"count({name}) - count(try_cast({name} AS int)) AS {name}_wide")
            for name in names
        ],
    )
    overflow_cols = [f"{name}_wide" for name in names]
    totals = array(
        *[expr(f"nvl(sum({column}), 0)") for column in ("size", *overflow_cols)]
    )
    fanout, (num_endpoints, *overflows) = materialise_with_metric(
        lambda df: stage_and_release(df.drop(*overflow_cols)), counts, totals
    )
    return (
        fanout,
        num_endpoints,
        [name for name, overflow in zip(names, overflows, strict=True) if not overflow],
    )


def _as_bigint(df: DataFrame, name: str) -> Column:
    """Cast a column to bigint. Unsigned 64-bit integers, which Spark stores as decimals, wrap around."""
    if df.schema[name].dataType.typeName() != "decimal":
        return col(name).cast("bigint")
    return expr(f"bigint(if({name} >= {1 << 63}, {name} - {1 << 64}, {name}))")


def _assign_blocks(sources: DataFrame, max_total_cost: int) -> DataFrame:
    """Assign each class a representative `src`, a block, and owner IDs within that block.

    `leads` flags the first class of each core in a block. Classes are sorted by core and then by smallest intermediate
    vertex, since classes that share that vertex tend to share others. The order affects only shuffle size.
    """
    classes = sources.groupBy(
        "class", "core", "core_work", "own_work", "least_via"
    ).agg(F.min("src").alias("src"))
    classes = classes.withColumn(
        "slices", _num_splits("core_work + own_work", ENDS_PER_TILE)
    )
    if max_total_cost <= ENDS_PER_TILE:
        classes = classes.withColumn("block", lit(0).cast("bigint"))
    else:
        classes = skew_join(
            classes, classes.groupBy("slices", "core").count(), ["slices", "core"]
        )
        preceding_cost = {
            "earlier": running_sum(
                f"own_work + core_work div count + {_CLASS_COST}"
            ).before_row()
        }
        classes = with_running(
            classes, preceding_cost, order=["core", "least_via", "class"], by=["slices"]
        )
        classes = classes.withColumn(
            "block", expr(f"nvl(earlier, 0) div (slices * {ENDS_PER_TILE})")
        )
    core_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("core")
    core_owner = shiftleft(dense_rank().over(core_window).cast("bigint"), _CLASS_BITS)
    class_index = row_number().over(core_window.orderBy("core", "class"))
    return classes.select(
        "class",
        "src",
        *_BLOCK_KEYS,
        core_owner.alias("core_owner"),
        (core_owner + class_index).alias("owner"),
        (class_index == rank().over(core_window)).alias("leads"),
    )


def _num_splits(amount: str, split_size: int) -> Column:
    """Return the number of splits, rounded up to a power of two so that any smaller split count divides a larger."""
    return expr(
        f"shiftleft(1L, int(ceil(log2(greatest(({amount}) / {split_size}, 1)))))"
    )


def _build_requests(edges: DataFrame, classes: DataFrame) -> DataFrame:
    """List the `owners` that need each `via`'s endpoints, per block. Blocks with more slices use more rows for them."""
    class_edges = skew_join(edges, classes.drop("class"), "src").where(
        f"leads OR size <= {HUB_WORDS}"
    )
    owner_edges = class_edges.withColumn(
        "owner", expr(f"if(size > {HUB_WORDS}, core_owner, owner)")
    )
    grouped = owner_edges.groupBy(
        *_BLOCK_KEYS, "via", "size", expr("pmod(xxhash64(owner), slices) AS part")
    )
    return grouped.agg(collect_list("owner").alias("owners")).drop("part")


def _build_endpoint_lists(
    second: DataFrame, names: Sequence[str], requests: DataFrame
) -> DataFrame:
    """Build bounded lists of each column's distinct endpoints per `via` and `slice`, for each `slices` value in use."""
    split_requests = requests.where(f"slices > 1 OR size > {ENDS_PER_LIST}").groupBy(
        "via", "size"
    )
    slice_counts = stage(split_requests.agg(collect_set("slices").alias("cuts")))
    edges = skew_join(second, slice_counts, "via", "left")
    edges = edges.withColumn(
        "slices",
        expr("explode(if(cuts IS NULL, array(1L), array_union(cuts, array(1L))))"),
    )
    buckets = {
        name: pmod(
            xxhash64(name), greatest("slices", _num_splits("size", ENDS_PER_LIST))
        )
        for name in names
    }
    # Replicate a row only if its endpoints hash to different buckets; each copy keeps only its own bucket's endpoints.
    edges = edges.withColumn("piece", explode(array_distinct(array(*buckets.values()))))
    edges = edges.withColumns(
        {
            name: when(bucket == col("piece"), col(name))
            for name, bucket in buckets.items()
        }
    )
    endpoint_lists = edges.groupBy("via", "slices", "piece").agg(
        *[collect_set(name).alias(name) for name in names]
    )
    return endpoint_lists.selectExpr("via", "slices", "piece % slices AS slice", *names)


def _count_tiles(
    requests: DataFrame, endpoint_lists: DataFrame, name: str
) -> DataFrame:
    """Count the endpoints in column `name` for each requesting `owner`, with one row per owner and slice."""
    non_empty = endpoint_lists.selectExpr(
        "via", "slices", "slice", f"{name} AS ends"
    ).where("size(ends) > 0")
    tiles = skew_join(requests, non_empty, ["via", "slices"])
    tiles = tiles.select(*_BLOCK_KEYS, "slice", "owners", "ends").groupBy(
        *_BLOCK_KEYS, "slice"
    )
    counts = tiles.applyInArrow(
        _count_tile, "slices bigint, block bigint, owner bigint, ends bigint"
    )
    return counts.withColumnRenamed("ends", name)


def _count_tile(tile: pa.Table) -> pa.Table:
    """Count the distinct endpoints of each core, and of each class excluding those already in its core."""
    owners = []
    counts = []
    core = None
    core_endpoints = None
    for owner, endpoints in _endpoints_by_owner(tile):
        if owner % (1 << _CLASS_BITS) == 0:
            core = owner >> _CLASS_BITS
            core_endpoints = endpoints
        elif owner >> _CLASS_BITS == core:
            endpoints = endpoints[
                core_endpoints.take(core_endpoints.searchsorted(endpoints), mode="clip")
                != endpoints
            ]
        owners.append(owner)
        counts.append(len(endpoints))
    block_cols = {name: pa.repeat(tile[name][0], len(owners)) for name in _BLOCK_KEYS}
    return pa.table({**block_cols, "owner": owners, "ends": counts})


def _endpoints_by_owner(tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each owner with its sorted, distinct endpoints, by ascending owner ID so a core precedes its classes."""
    owners = pc.list_flatten(tile["owners"]).to_numpy()
    endpoint_lists = tile["ends"].combine_chunks()
    order = np.argsort(owners, kind="stable")
    row_indices = pc.list_parent_indices(tile["owners"].combine_chunks()).take(order)
    for owner, start, count in zip(
        *np.unique(owners[order], return_index=True, return_counts=True), strict=True
    ):
        endpoints = np.sort(
            endpoint_lists.take(row_indices.slice(start, count)).values.to_numpy()
        )
        yield int(owner), endpoints[
            np.concatenate([[True], endpoints[1:] != endpoints[:-1]])
        ]
