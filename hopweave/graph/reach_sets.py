"""Multi-source breadth-first search, with start vertices encoded as bitsets.

While `paths.reach` has a row per start and vertex, a row here records which of 512 starts have just reached a vertex,
and one bitwise OR advances them all (Then et al., "The More the Merrier", 2014). Vertices with the same predecessors
are reached by the same starts, so they form an equivalence class and share rows: all vertices whose only predecessor
is the same hub cost as much as a single vertex.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bit_or,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import IntegralType

from hopweave.graph.adjacency import Adjacency
from hopweave.graph.levels import Level, hop_range
from hopweave.operators.dedup import union_all
from hopweave.operators.distinct import set_digest
from hopweave.operators.joins import skew_join
from hopweave.plans.concurrency import run_concurrently
from hopweave.plans.staging import stage

_BITSET_WORD_COLUMNS = [f"word{i}" for i in range(8)]
STARTS_PER_BLOCK = 64 * len(_BITSET_WORD_COLUMNS)


class ReachSets(NamedTuple):
    """Reachability and shortest distances from a set of start vertices, over one or more edges.

    `starts` maps each start (`id`) to a `bit` in a `block`, and `classes` maps each vertex (`id`) to its equivalence
    class, `end`. A row of `levels` holds a bitset of the starts in a `block` whose distance to a class is `hops`.
    """

    starts: DataFrame
    classes: DataFrame
    levels: DataFrame

    @classmethod
    def of(
        cls, starts: DataFrame, edges: DataFrame, max_hops: int | None
    ) -> "ReachSets":
        """Search from every `id` in `starts` for up to `max_hops` edges, or without a limit if it is None.

        The other columns of `starts` are grouping keys for the counts, so they should have low cardinality.
        """
        if max_hops is not None and max_hops < 1:
            raise ValueError("max_hops must be at least 1")
        arcs = stage(edges.select("src", "dst").dropna().distinct())
        start_bits, classes = run_concurrently(
            arcs.sparkSession,
            stage,
            [_assign_bit_positions(starts, arcs), _group_by_predecessors(arcs)],
        )
        edges_to_classes = stage(
            skew_join(arcs, classes, expr("dst = id"))
            .selectExpr("src AS id", "end AS dst")
            .distinct()
        )
        class_adjacency = Adjacency.of(
            skew_join(edges_to_classes, classes, "id")
            .selectExpr("end AS src", "dst")
            .distinct()
        )

        start_mask = {
            word: expr(f"if(bit div 64 = {i}, shiftleft(1L, bit % 64), 0)")
            for i, word in enumerate(_BITSET_WORD_COLUMNS)
        }
        candidates = (
            skew_join(edges_to_classes.toDF("id", "end"), start_bits, "id")
            .withColumns(start_mask)
            .drop("id", "bit")
        )
        levels = []
        for hops in hop_range(max_hops):
            level = Level.of(_find_newly_reached(candidates, levels))
            levels.append(level.frame)
            if level.rows == 0 or hops == max_hops:
                break
            candidates = level.extend(class_adjacency)
        return cls(
            start_bits,
            classes,
            union_all(df.withColumn("hops", lit(n)) for n, df in enumerate(levels, 1)),
        )

    def counts(self) -> DataFrame:
        """Count the `starts` that reach each vertex (`id`), excluding itself, by group and distance (`hops`)."""
        return self._sums(self.levels, self.cycles())

    def totals(self, weights: DataFrame) -> DataFrame:
        """Return `counts` plus the total `weight` of the counted starts, as an exact decimal.

        `weights` has at most one signed integer `weight` per `id`; missing or null weights count as 0. Each block's
        weights are stored as a bit-sliced index (O'Neil and Quass, "Improved Query Performance with Variant Indexes",
        1997), so a row's total is computed from popcounts without enumerating its starts.
        """
        if not isinstance(weights.schema["weight"].dataType, IntegralType):
            raise TypeError("weights must be whole numbers; scale and round them first")
        weights = stage(weights.selectExpr("id", "bigint(weight) AS weight"))
        popcount_sql = " + ".join(
            f"bit_count({word} & digit.{word})" for word in _BITSET_WORD_COLUMNS
        )
        weight_sum_sql = f"aggregate(digits, 0::decimal(38, 0), (total, digit) -> total + digit.worth * ({popcount_sql}))"
        bit_slices = _build_bit_slices(
            self.starts.select("id", "block", "bit").join(weights, "id")
        )
        joined = skew_join(self.levels, _disable_broadcast(bit_slices), "block", "left")
        corrections = self.cycles().join(
            weights.selectExpr("id", "-(weight::decimal(38, 0)) AS weight"),
            "id",
            "left",
        )
        return self._sums(
            joined.withColumn("weight", expr(f"nvl({weight_sum_sql}, 0)")),
            corrections,
            "weight",
        )

    def cycles(self) -> DataFrame:
        """Return the start vertices that reach themselves, with their shortest cycle length as `hops`."""
        bitsets = _disable_broadcast(self.levels.drop(*self._groups))
        start_bitsets = self.starts.join(self.classes, "id").join(
            bitsets, ["end", "block"]
        )
        self_reachable = start_bitsets.where(
            f"getbit(array({', '.join(_BITSET_WORD_COLUMNS)})[int(bit div 64)], bit % 64) = 1"
        )
        return self_reachable.select("id", *self._groups, "hops")

    def _sums(self, levels: DataFrame, cycles: DataFrame, *measures: str) -> DataFrame:
        """Sum start counts and `measures` per class, join to vertices, and remove self-contributions via `cycles`."""
        sums = [F.sum(name).alias(name) for name in ("starts", *measures)]
        popcount = expr(
            " + ".join(f"bit_count({word})" for word in _BITSET_WORD_COLUMNS)
        )
        per_class = (
            levels.withColumn("starts", popcount)
            .groupBy("end", *self._groups, "hops")
            .agg(*sums)
        )
        terms = union_all(
            [
                skew_join(self.classes, per_class, "end"),
                cycles.withColumn("starts", lit(-1)),
            ]
        )
        return terms.groupBy("id", *self._groups, "hops").agg(*sums).where("starts > 0")

    @property
    def _groups(self) -> list[str]:
        return self.starts.drop("id", "block", "bit").columns


def _assign_bit_positions(starts: DataFrame, arcs: DataFrame) -> DataFrame:
    """Assign adjacent bits to starts with the same minimum successor, since they tend to reach the same vertices."""
    group_cols = starts.drop("id").columns
    successors = arcs.groupBy(expr("src AS id")).agg(F.min("dst").alias("_successor"))
    rebalanced = (
        starts.distinct().join(successors, "id").hint("rebalance", "_successor")
    )
    ordered = rebalanced.sortWithinPartitions(*group_cols, "_successor", "id")
    numbered = ordered.withColumn("_n", monotonically_increasing_id())
    block = F.min("_n").over(
        Window.partitionBy(*group_cols, expr(f"_n div {STARTS_PER_BLOCK}"))
    )
    return numbered.select(
        "id",
        block.alias("block"),
        expr(f"int(_n % {STARTS_PER_BLOCK}) AS bit"),
        *group_cols,
    )


def _build_bit_slices(starts: DataFrame) -> DataFrame:
    """Build up to 64 bit slices (`digits`) of the weights in each block.

    Each slice has a place value (`worth`) and a bitset of the starts with that bit set. The sign bit's value is -2^63.
    """
    slice_aggs = [
        expr(f"bit_or(shiftleft(bigint(getbit(weight, {position})), bit % 64))")
        for position in range(64)
    ]
    per_word = starts.groupBy("block", expr("bit div 64 AS word")).agg(
        array(*slice_aggs).alias("ones")
    )
    nonzero_words = per_word.selectExpr(
        "block", "word", "posexplode(ones) AS (place, bits)"
    ).where("bits != 0")
    word_aggs = [
        expr(f"bit_or(if(word = {i}, bits, 0)) AS {name}")
        for i, name in enumerate(_BITSET_WORD_COLUMNS)
    ]
    bit_slice = struct(
        expr("shiftleft(1L, place)::decimal(19, 0) AS worth"), *_BITSET_WORD_COLUMNS
    )
    return (
        nonzero_words.groupBy("block", "place")
        .agg(*word_aggs)
        .groupBy("block")
        .agg(collect_list(bit_slice).alias("digits"))
    )


def _group_by_predecessors(arcs: DataFrame) -> DataFrame:
    vertices = arcs.groupBy(expr("dst AS id")).agg(
        set_digest("src").alias("predecessors")
    )
    digests = (
        vertices.select("predecessors").distinct().sortWithinPartitions("predecessors")
    )
    class_ids = digests.withColumn("end", monotonically_increasing_id())
    return skew_join(vertices, class_ids, "predecessors").select("id", "end")


def _find_newly_reached(
    candidates: DataFrame, previous_levels: list[DataFrame]
) -> DataFrame:
    """Return the candidate bits not set in any previous level, per class and block. All steps share a partitioning."""
    keys = candidates.drop(*_BITSET_WORD_COLUMNS).columns
    word_aggs = [bit_or(word).alias(word) for word in _BITSET_WORD_COLUMNS]
    group_aggs = [
        any_value(name).alias(name) for name in keys if name not in ("end", "block")
    ]
    reached = candidates.groupBy("end", "block").agg(*group_aggs, *word_aggs)
    if not previous_levels:
        return reached
    seen = union_all(previous_levels).selectExpr(
        "end", "block", *[f"{word} AS seen_{word}" for word in _BITSET_WORD_COLUMNS]
    )
    unseen_aggs = [
        expr(f"bit_and({word} & ~nvl(seen_{word}, 0)) AS {word}")
        for word in _BITSET_WORD_COLUMNS
    ]
    grouped = reached.join(_disable_broadcast(seen), ["end", "block"], "left").groupBy(
        "end", "block"
    )
    return grouped.agg(*group_aggs, *unseen_aggs).where(
        f"({' | '.join(_BITSET_WORD_COLUMNS)}) != 0"
    )


def _disable_broadcast(bitsets: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Dense bitsets compress so well that file size underestimates their memory use."""
    return bitsets.hint("merge")
