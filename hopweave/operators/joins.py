"""Equi-joins that handle skewed join keys.

Choose by join cardinality: a plain join when keys are unique on both sides or the tables are bucketed, `skew_join`
when they are unique on one side, and `tiled_join` for many-to-many joins.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from hopweave.operators.dedup import union_all
from hopweave.plans.staging import materialise_with_metric, stage
from hopweave.session import shuffle_partitions

# Approximate maximum number of rows per join key that a task receives from each side.
TILE_ROWS = 1_000

_MAX_PARTITIONS = 2**31 - 1
# Target input plus output rows per task, used to cap the partition count when `measure_now` is set.
_ROWS_PER_TASK = 100_000
_UNLIMITED_ROWS = 2**62
# Maximum Bloom filter size in 64-bit words, which also bounds the number of broadcast rows.
_BLOOM_FILTER_WORDS = 1 << 17


def skew_join(
    left: DataFrame, right: DataFrame, on: str | list | Column, how: str = "inner"
) -> DataFrame:
    """Join two DataFrames so that adaptive query execution (AQE) can split a skewed key across tasks.

    AQE only does this when both sides read directly from a shuffle and no downstream operator relies on the join's
    partitioning. A side that was just grouped by the join key, such as a deduplicated or aggregated table, would be
    joined without a new shuffle, sending the other side's skewed key to a single task. The same happens if the result
    is grouped by that key. Spark still broadcasts a side that is below its broadcast threshold.
    """
    return _hide_partitioning(
        _hide_partitioning(left).join(_hide_partitioning(right), on, how)
    )


def _hide_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner. Coalescing to more partitions than exist moves no rows."""
    return df.coalesce(_MAX_PARTITIONS)


def semi_join(
    df: DataFrame, column: str, lookup_df: DataFrame, lookup_column: str | None = None
) -> DataFrame:
    """Return rows whose `column` has a match in `lookup_df`. `lookup_column` defaults to the same column name."""
    lookup_keys = lookup_df.selectExpr(f"{lookup_column or column} AS _known")
    return skew_join(df, lookup_keys, expr(f"{column} = _known"), "left_semi")


def bloom_prefilter(df: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
    """Filter `df` with a bounded-size Bloom filter built from `column` of `lookup_df`.

    All matching rows are kept, but false positives are possible. `df` is not shuffled, so running this before an
    exact join avoids shuffling most of the wide rows that the join would discard.
    """
    common_type = df.select(column).union(lookup_df.select(column)).schema[0].dataType
    key_hash = xxhash64(col(column).cast(common_type))
    word_index = pmod(shiftright(key_hash, 12), lit(_BLOOM_FILTER_WORDS))
    one = lit(1).cast("bigint")
    bit1, bit2 = (
        call_function("shiftleft", one, pmod(shiftright(key_hash, n), 64).cast("int"))
        for n in (0, 6)
    )
    mask = bit1.bitwiseOR(bit2)
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def with_counts(df: DataFrame, counts_df: DataFrame, on: str | list[str]) -> DataFrame:
    """Left join per-key counts onto `df`, filling missing counts with 0."""
    join_keys = [on] if isinstance(on, str) else on
    filled_counts = {
        name: expr(f"coalesce(`{name}`, 0)")
        for name in counts_df.columns
        if name not in join_keys
    }
    return skew_join(df, counts_df, join_keys, "left").withColumns(filled_counts)


class JoinSide(NamedTuple):
    """One side of a tiled join: its rows, its join keys, and the columns hashed to assign rows to tiles."""

    rows: DataFrame
    keys: Sequence[Column]
    spread_by: Sequence[Column | str]
    tile_rows: int = TILE_ROWS


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    tile_rows: int = TILE_ROWS,
    measure_now: bool = False,
) -> DataFrame:
    """Run a salted many-to-many inner join that stays balanced even if one key produces most of the output.

    AQE sizes tasks by their input, so it can't detect a key whose few thousand rows per side multiply into billions.
    This splits each skewed key's cross product into a grid of tiles and joins each tile separately. Both sides are
    read twice, so materialise them first if they are expensive. With `measure_now`, skewed keys are computed eagerly;
    Spark then knows how few there are and can look them up without shuffling either side.
    """
    sides = [
        JoinSide(df, [col(name) for name in on], df.columns, tile_rows)
        for df in (left, right)
    ]
    left, right = _tile(*sides, measure_now)
    return left.join(right, [*on, "_tile"]).drop("_tile")


def tiled_join_on(
    left: JoinSide, right: JoinSide, condition: Column, how: str = "inner"
) -> DataFrame:
    """Like `tiled_join`, but join aliased DataFrames on key expressions and an extra condition.

    `how` is 'inner' or 'left'. A left join only splits the left side, because each left row must be in the same tile
    as all of its matches.
    """
    left_tiles, right_tiles = _tile(
        left, right if how == "inner" else right._replace(tile_rows=_UNLIMITED_ROWS)
    )
    same_tile = [
        *(a == b for a, b in zip(left.keys, right.keys, strict=True)),
        expr("_tile = _other_tile"),
    ]
    joined_df = left_tiles.join(
        right_tiles.withColumnRenamed("_tile", "_other_tile"),
        [*same_tile, condition],
        how,
    )
    return joined_df.drop("_tile", "_other_tile")


def _tile(
    left: JoinSide, right: JoinSide, measure_now: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Replicate each row once per `_tile` it belongs to, and repartition both sides by join key and tile."""
    key_names = [f"_key{i}" for i in range(len(left.keys))]
    key_dfs = [
        left.rows.select(*left.keys, lit(True)),
        right.rows.select(*right.keys, lit(False)),
    ]
    key_counts = union_all(df.toDF(*key_names, "is_left") for df in key_dfs).groupBy(
        *key_names
    )
    key_counts = key_counts.agg(
        count_if("is_left").alias("lefts"), expr("count_if(NOT is_left) AS rights")
    )
    # An explicit partition count stops AQE from coalescing tiles that look small by input size.
    num_partitions, num_skewed_keys = shuffle_partitions(left.rows.sparkSession), None
    is_skewed = f"lefts > {left.tile_rows} OR rights > {right.tile_rows}"

    def build_grids(counts_df: DataFrame) -> DataFrame:
        return counts_df.where(is_skewed).selectExpr(
            *key_names,
            f"greatest(ceil(lefts / {left.tile_rows}), 1) AS _rows",
            f"greatest(ceil(rights / {right.tile_rows}), 1) AS _columns",
        )

    if measure_now:
        stats = expr(
            f"array(count_if({is_skewed}), nvl(sum(double(lefts) * rights + lefts + rights), 0))"
        )
        grids, (num_skewed_keys, num_rows) = materialise_with_metric(
            lambda df: stage(build_grids(df)), key_counts, stats
        )
        num_partitions = min(num_partitions, int(num_rows) // _ROWS_PER_TASK + 1)
    else:
        grids = build_grids(key_counts)

    def assign_tiles(side: JoinSide, salt_axis: str, replica_axis: str) -> DataFrame:
        if num_skewed_keys == 0:
            return side.rows.withColumn("_tile", lit(0)).repartition(
                num_partitions, *side.keys
            )
        same_key = [
            key.eqNullSafe(col(name))
            for key, name in zip(side.keys, key_names, strict=True)
        ]
        salted = skew_join(side.rows, grids, same_key, "left").select(
            "*",
            coalesce(
                pmod(xxhash64(*side.spread_by), col(f"{salt_axis}s")), lit(0)
            ).alias(salt_axis),
            expr(
                f"explode(sequence(0L, nvl({replica_axis}s, 1) - 1)) AS {replica_axis}"
            ),
        )
        tiled = salted.withColumn("_tile", expr("shiftleft(_row, 32) + _column"))
        return tiled.drop(
            *key_names, "_row", "_rows", "_column", "_columns"
        ).repartition(num_partitions, *side.keys, "_tile")

    return assign_tiles(left, "_row", "_column"), assign_tiles(
        right, "_column", "_row"
    ).hint("merge")


def co_member_pairs(members: DataFrame, group: str, member: str) -> DataFrame:
    """Self-join `members` on `group`, returning each unordered pair of distinct members once per shared group.

    `members` has one row per group and member. All columns except `group` are returned twice, suffixed with `_a` for
    the smaller member and `_b` for the larger. Use this only when the pairs themselves are the required output, and
    pre-aggregate `members` as much as possible.
    """

    def add_suffix(suffix: str) -> DataFrame:
        return members.withColumnsRenamed(
            {name: name + suffix for name in members.columns if name != group}
        )

    return tiled_join(add_suffix("_a"), add_suffix("_b"), [group]).where(
        f"{member}_a < {member}_b"
    )


def links_within_groups(links: DataFrame, members: DataFrame) -> DataFrame:
    """Return each link (`src`, `dst`, ...) once per `group` that contains both of its endpoints.

    `members` has one row per `group` and `member`; its other columns are returned prefixed with `src_` and `dst_`.
    Each link is joined first on the endpoint with fewer groups and then on the other, which limits fan-out from
    members that belong to many groups.
    """
    group_counts = members.groupBy("member").count()
    links_with_counts = links
    for endpoint in ("src", "dst"):
        links_with_counts = skew_join(
            links_with_counts,
            group_counts.toDF(endpoint, f"_{endpoint}_groups"),
            endpoint,
        )
    oriented = links_with_counts.selectExpr(
        *links.columns,
        "if(_src_groups <= _dst_groups, src, dst) AS _light",
        "if(_src_groups <= _dst_groups, dst, src) AS _heavy",
    )
    attributes = [name for name in members.columns if name not in ("group", "member")]

    def add_prefix(prefix: str) -> DataFrame:
        return members.withColumnsRenamed(
            {"member": prefix, **{name: f"{prefix}_{name}" for name in attributes}}
        )

    matched = skew_join(
        skew_join(oriented, add_prefix("_light"), "_light"),
        add_prefix("_heavy"),
        ["_heavy", "group"],
    )
    endpoint_exprs = [
        f"if({endpoint} = _light, _light_{name}, _heavy_{name}) AS {endpoint}_{name}"
        for endpoint in ("src", "dst")
        for name in attributes
    ]
    return matched.selectExpr("group", *links.columns, *endpoint_exprs)
