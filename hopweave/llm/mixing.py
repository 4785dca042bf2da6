"""Temperature-based source mixing. Uses only built-in Spark functions and does not shuffle text while mixing.

A source's weight is proportional to its token share raised to an exponent: 1 preserves the original distribution, and
0 weights all sources equally. Bisection lowers the exponent until the mixture reaches the target entropy or a source
hits the repetition limit. Each source then fills its token quota with full epochs, followed by a partial epoch
sampled from a seeded permutation of its document blocks.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from hopweave.llm.columns import WORD_PATTERN, unused_column_name, flatten_struct
from hopweave.operators.joins import skew_join
from hopweave.operators.ordered import running_sum, with_running
from hopweave.plans.staging import stage

_BISECTION_STEPS = 60


class Temperature(NamedTuple):
    """The chosen exponent, the sum of `tokens ** exponent` over all sources, and the total token budget."""

    exponent: float
    normaliser: float
    budget: float


class Mixture(NamedTuple):
    """The mixed rows and the mixing plan, which lists `tokens`, `weight`, token `quota` and `exponent` per `source`."""

    rows: DataFrame
    plan: DataFrame


def mix_sources(
    docs: DataFrame,
    target_entropy: float = 0.95,
    max_epochs: float = 2.0,
    token_budget: int | None = None,
    block_docs: int = 256,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    tokens: Column | None = None,
    epoch: str = "epoch",
    block_order: str = "block_order",
    min_levelling: float = 0.0,
) -> Mixture:
    """Resample each source to its temperature-scaled share of `token_budget` (default: the total token count).

    Uses the largest exponent at which the entropy of the weights reaches `target_entropy` times its maximum, increased
    if needed so that no source is allocated more than `max_epochs` times its tokens. A source never exceeds its quota
    and falls short by less than one document. `tokens` is the token count per row (default: the word count of `text`).

    Sources that are already fairly balanced meet typical targets without resampling. `min_levelling` raises the target
    to close at least that fraction of the gap between the original entropy and the maximum.

    Adds a zero-based `epoch` and a `block_order` column. Sorting by both gives the training order, in which blocks of
    about `block_docs` documents are permuted for each epoch. Sampling depends only on `seed` and the keys, so rows
    with the same key, including null, are kept or dropped together. A null source is treated as its own source. Null
    or negative token counts are treated as 0: these rows are sampled with their source but use no quota. Sources with
    no tokens are dropped. Empty input produces empty output.
    """
    token_count = regexp_count("text", lit(WORD_PATTERN)) if tokens is None else tokens
    source_key = struct(col(source).alias("source"))
    key_hash = xxhash64(lit(seed), key)
    sizes_df = stage(
        docs.select(
            source_key, key_hash, greatest(token_count, lit(0)).cast("bigint")
        ).toDF("origin", "draw", "size")
    )
    source_stats_df = sizes_df.groupBy("origin").agg(
        F.sum("size").alias("tokens"), ceil(count("*") / block_docs).alias("blocks")
    )
    source_stats_df = stage(source_stats_df.where("tokens > 0"))
    # Equal-sized sources are interchangeable here, and n tokens yield fewer than sqrt(2n) distinct sizes to collect.
    histogram = np.array(
        sorted(source_stats_df.groupBy("tokens").count().collect())
    ).reshape(-1, 2)
    temperature = choose_temperature(
        *histogram.T, target_entropy, max_epochs, token_budget, min_levelling
    )
    weight = F.pow("tokens", temperature.exponent) / temperature.normaliser
    quota = least(
        F.round(weight * temperature.budget), floor(col("tokens") * max_epochs)
    ).cast("bigint")
    plan_df = source_stats_df.withColumns(
        {"weight": weight, "quota": quota, "exponent": lit(temperature.exponent)}
    )

    plan_col = unused_column_name(docs, "plan")
    order_col = unused_column_name(docs, "place")
    cutoffs_df = stage(
        _compute_last_epoch_cutoff(sizes_df, plan_df, seed).select(
            struct("*").alias(plan_col)
        )
    )
    whole_epochs = col(plan_col)["whole_epochs"]
    num_blocks = col(plan_col)["blocks"]
    position = struct(
        _block_order(source_key, key_hash, num_blocks, whole_epochs, seed).alias(
            "block_order"
        ),
        key_hash.alias("draw"),
    )
    num_copies = whole_epochs + coalesce(
        position < col(plan_col)["cut"], lit(False)
    ).cast("bigint")
    sort_keys = transform(
        sequence(lit(0), num_copies - 1),
        lambda n: struct(
            n.alias(epoch),
            _block_order(source_key, key_hash, num_blocks, n, seed).alias(block_order),
        ),
    )
    sampled_df = skew_join(
        docs, cutoffs_df, source_key == col(plan_col)["origin"]
    ).where(num_copies > 0)
    mixed_df = flatten_struct(
        sampled_df.withColumn(order_col, explode(sort_keys)), order_col
    ).drop(plan_col)
    return Mixture(
        mixed_df,
        plan_df.select("origin.source", "tokens", "weight", "quota", "exponent"),
    )


def with_training_order(
    mixed_df: DataFrame,
    block_docs: int = 256,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Add the sort key `training_order`, a struct of `epoch` and `block_order`, to a mixture stored without one.

    Copies of a document (same key and text) are assigned to consecutive epochs. Mixing distinct documents never
    produces more copies than `max_epochs` allows. Each source's blocks of about `block_docs` rows are permuted for
    each epoch. Null keys, sources and texts are treated as regular values, and empty input produces empty output.
    The rows are shuffled once.
    """
    stats_col = unused_column_name(mixed_df, "source")
    source_key = struct(col(source).alias("source"))
    stats_df = mixed_df.groupBy(source_key.alias("origin")).agg(
        ceil(count("*") / block_docs).alias("blocks")
    )
    joined_df = skew_join(
        mixed_df,
        stage(stats_df.select(struct("*").alias(stats_col))),
        source_key == col(stats_col)["origin"],
    )
    epoch = (
        row_number()
        .over(Window.partitionBy(key, xxhash64(text)).orderBy(source))
        .cast("bigint")
        - 1
    )
    block_order = _block_order(
        source_key, xxhash64(lit(seed), key), col(stats_col)["blocks"], epoch, seed
    )
    training_order = struct(epoch.alias("epoch"), block_order.alias("block_order"))
    return joined_df.withColumn("training_order", training_order).drop(stats_col)


def choose_temperature(
    tokens: np.ndarray,
    source_counts: np.ndarray,
    target_entropy: float,
    max_epochs: float,
    token_budget: int | None = None,
    min_levelling: float = 0.0,
) -> Temperature:
    """Find the exponent by bisection for a corpus in which `source_counts[i]` sources have `tokens[i]` tokens each."""
    if not (0 <= target_entropy <= 1 and 0 <= min_levelling <= 1):
        raise ValueError("target_entropy and min_levelling are shares, from 0 to 1")
    if len(tokens) == 0:
        return Temperature(1.0, 1.0, 0.0)
    tokens = tokens.astype(float)
    total_tokens = float(source_counts @ tokens)
    budget = total_tokens if token_budget is None else float(token_budget)
    if not 0 <= budget <= max_epochs * total_tokens:
        raise ValueError(
            f"{total_tokens:.0f} tokens can't fill a budget of {budget:.0f} in {max_epochs} epochs"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return tokens**exponent / (source_counts @ tokens**exponent)

    def compute_entropy(exponent: float) -> float:
        weights = compute_weights(exponent)
        return -(source_counts @ (weights * np.log(weights)))

    def below_target_entropy(exponent: float) -> bool:
        base_entropy = compute_entropy(1.0)
        max_entropy = np.log(source_counts.sum())
        min_entropy = (
            base_entropy + min_levelling * (max_entropy - base_entropy)
            if min_levelling
            else 0.0
        )
        return compute_entropy(exponent) < max(
            target_entropy * max_entropy, min_entropy
        )

    def within_repetition_limit(exponent: float) -> bool:
        return np.max(compute_weights(exponent) * budget / tokens) <= max_epochs

    exponent = max(
        _bisect_exponent(below_target_entropy),
        _bisect_exponent(within_repetition_limit),
    )
    return Temperature(exponent, float(source_counts @ tokens**exponent), budget)


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] that satisfies the monotonic `predicate`, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _block_order(
    source_key: Column, key_hash: Column, num_blocks: Column, epoch: Column, seed: int
) -> Column:
    """Return the sort key of a document's block in the given epoch's permutation."""
    return xxhash64(lit(seed), source_key, epoch, pmod(key_hash, num_blocks))


def _compute_last_epoch_cutoff(
    sizes_df: DataFrame, plan_df: DataFrame, seed: int
) -> DataFrame:
    """Compute each source's `whole_epochs` and `cut`, the position of the first document over quota in its last epoch.

    A running total over blocks finds the block that exceeds the quota, and a second one finds the document within it.
    """
    epochs_df = plan_df.selectExpr(
        "origin",
        "blocks",
        "quota div tokens AS whole_epochs",
        "quota % tokens AS allowance",
    )
    block_order = _block_order(
        col("origin"), col("draw"), col("blocks"), col("whole_epochs"), seed
    )
    candidates_df = skew_join(
        sizes_df, epochs_df.where("allowance > 0"), "origin"
    ).withColumn("block_order", block_order)

    def find_cutoff(df: DataFrame, order_cols: list[str]) -> DataFrame:
        grouped_df = df.groupBy("origin", "allowance", *order_cols).agg(
            F.sum("size").alias("size")
        )
        totals_df = with_running(
            grouped_df, {"spent": running_sum("size")}, order=order_cols, by=["origin"]
        )
        boundary_df = totals_df.where("spent > allowance AND spent - size <= allowance")
        return boundary_df.selectExpr(
            "origin", *order_cols, "allowance - (spent - size) AS allowance"
        )

    last_block_df = skew_join(
        candidates_df.drop("allowance"),
        find_cutoff(candidates_df, ["block_order"]),
        ["origin", "block_order"],
    )
    cutoffs_df = find_cutoff(last_block_df, ["block_order", "draw"]).selectExpr(
        "origin", "struct(block_order, draw) AS cut"
    )
    return epochs_df.drop("allowance").join(cutoffs_df, "origin", "left")
