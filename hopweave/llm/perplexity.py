"""Quality filtering by perplexity under a Kneser-Ney trigram model of trusted text.

The model counts every word and trigram of all trusted text and is stored as a sharded table; only arrays over the
frequent words are collected and broadcast. Scoring joins the documents' trigrams with those shards. Both sides are
shuffled as compressed blocks, at about four bytes per trigram plus eight for each hashed word in it. Partial costs
are also returned as blocks, and are converted to rows only after being aggregated per text.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from hopweave.llm import blocks
from hopweave.llm import kneser_ney as kn
from hopweave.llm.batches import (
    chunks,
    group_sums,
    mix64,
    sizes_to_offsets,
    run_offsets,
    limit_arrow_batch_bytes,
)
from hopweave.llm.columns import unused_column_name
from hopweave.operators.dedup import union_all
from hopweave.operators.joins import skew_join
from hopweave.plans.shipping import ship_package
from hopweave.plans.staging import stage, stage_and_release, staged_briefly
from hopweave.session import shuffle_partitions

# The kinds of blocks, in the order in which a shard's task reads them.
_TRIGRAMS, _SPLIT_BIGRAMS, _RARE_WORDS, _REQUEST = range(4)
_BLOCK_SCHEMA = "shard int, lane int, kind int, block binary"
_RESPONSE_SCHEMA = "inbox int, block binary"
# Larger than usual, since blocks compress better the more trigrams they hold.
_CHUNK_BYTES = 4 << 20
# Costs are summed as fixed-point integers, so the result doesn't depend on summation order.
_UNITS_PER_BIT = 1 << 20
# Fraction of documents sampled to estimate the load on each shard. Affects load balancing only, never results.
_LOAD_SAMPLE_FRACTION = 0.02
# One task scores about this many trigrams per training token in its shard.
_REQUESTS_PER_SHARD_TOKEN = 4
# Number of request results combined into one response batch.
_RESULTS_PER_RESPONSE = 256
# Approximate maximum number of texts aggregated in one response partition (`inbox`).
_TEXTS_PER_RESPONSE_PARTITION = 1 << 19
# Sending a text's reference to a shard and getting the response takes about as much space as this many trigrams.
_TRIGRAMS_PER_SHARD_LOOKUP = 3
# Minimum number of hash buckets for cross-shard count lookups, and approximate maximum number of counts per bucket.
_PARTS_PER_SHARD = 16
_COUNTS_PER_PART = 1 << 20


class TrigramModel(NamedTuple):
    """The broadcast `Vocabulary` and `Smoothing`, and the table of count blocks."""

    vocabulary: Broadcast
    smoothing: Broadcast
    shards: DataFrame


class _ScoringPlan(NamedTuple):
    """The number of sequential passes (`waves`), salts per hot shard (`lanes`) and response partitions (`inboxes`)."""

    waves: int
    lanes: dict[int, int]
    inboxes: int


def train_trigram_model(
    trusted: DataFrame,
    text: str = "text",
    broadcast_words: int = 200_000,
    shard_tokens: int = 1 << 20,
    lifetime: ExitStack | None = None,
) -> TrigramModel:
    """Train an unpruned trigram model on the full texts of `trusted`, which is read twice.

    Words are split on whitespace and are case-insensitive for A to Z. Up to `broadcast_words` frequent words get short
    ids; the rest are identified by hash and have their counts stored in the shards, which takes more space but doesn't
    affect results. Only words absent from `trusted` are unknown. A shard holds the trigrams of about `shard_tokens`
    tokens. Null and blank texts are ignored and duplicate texts are counted each time. Without any trusted text, all
    words are equally likely. The model's tables are retained until `lifetime` is closed or, if it is omitted, until
    the application ends.
    """
    if broadcast_words + kn.RESERVED_IDS > kn.HASHED_WORD_ID:
        raise ValueError(
            f"broadcast_words can be {kn.HASHED_WORD_ID - kn.RESERVED_IDS} at most"
        )
    ship_package(trusted.sparkSession)
    texts = trusted.select(col(text).alias("text"))
    sc = trusted.sparkSession.sparkContext

    def materialize(df: DataFrame) -> DataFrame:
        return (
            lifetime.enter_context(staged_briefly(df, release=True))
            if lifetime
            else stage_and_release(df)
        )

    with limit_arrow_batch_bytes(trusted, _CHUNK_BYTES):
        local_vocabulary = _fit_vocabulary(texts, broadcast_words, shard_tokens)
        vocabulary = sc.broadcast(local_vocabulary)
        trigrams = materialize(_count_trigrams(texts, vocabulary))
    with staged_briefly(_summarise_shards(trigrams, vocabulary)) as summary:
        split_bigrams = materialize(
            summary.where("middle >= 0")
            .groupBy("middle", "word")
            .agg(F.sum("count").alias("count"))
        )
        merged_summary = union_all(
            [
                summary.where("middle < 0"),
                split_bigrams.withColumns({"n": lit(2), "times": lit(1)}),
            ]
        )
        continuation_counts = materialize(
            merged_summary.where("n = 2")
            .groupBy("word")
            .agg(F.sum("times").alias("continuations"))
        )
        smoothing = _smoothing(
            merged_summary,
            continuation_counts,
            split_bigrams,
            len(local_vocabulary.stretches) - 1,
        )
    bigrams = _fetch_ngram_counts(
        split_bigrams,
        trigrams,
        lambda ngrams: vocabulary.value.split_bigrams(ngrams),
        _SPLIT_BIGRAMS,
    )
    shards = [trigrams, materialize(bigrams)]
    if local_vocabulary.rare_words:
        rare_counts = continuation_counts.where(col("word") >= kn.HASHED_WORD_ID)
        shards.append(
            materialize(
                _fetch_ngram_counts(
                    rare_counts,
                    trigrams,
                    lambda ngrams: ngrams[ngrams >= kn.HASHED_WORD_ID][None],
                    _RARE_WORDS,
                )
            )
        )
    return TrigramModel(vocabulary, sc.broadcast(smoothing), union_all(shards))


def with_perplexity(
    docs: DataFrame,
    model: TrigramModel,
    waves: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `bits_per_word`, rounded to three decimals, and `perplexity`, which is `2 ** bits_per_word`.

    Every trigram of every text is scored, and the end of a text counts as a word. The corpus is joined in `waves`
    sequential passes, which divides the shuffle space needed without affecting results. If the model is so large that
    a text has few trigrams in each shard, responses take much of that space, and up to four times as many passes are
    used. `key` only distributes duplicate texts across tasks, so it may be null or non-unique; identical texts get
    identical results. Texts without any words get null.
    """
    return _with_scores(docs, _compute_scores(docs, model, waves, key, text), key, text)


def with_held_out_perplexity(
    docs: DataFrame,
    trusted: DataFrame,
    folds: int = 2,
    waves: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add out-of-fold `with_perplexity` scores, avoiding leakage when the corpus contains the `trusted` texts.

    Texts are assigned to `folds` by hash, so duplicates share a fold, and each fold is scored by a model trained on
    all trusted texts of the other folds. `trusted` may be the result of a join: it is computed only once per fold.
    """
    if folds < 2:
        raise ValueError("holding texts out takes at least two folds")
    fold_col = pmod(xxhash64(text), folds)
    scores = []
    for fold in range(folds):
        with ExitStack() as lifetime:
            with staged_briefly(
                trusted.where(fold_col != fold).select(text), release=True
            ) as training_texts:
                model = train_trigram_model(training_texts, text, lifetime=lifetime)
            scores.append(
                _compute_scores(docs.where(fold_col == fold), model, waves, key, text)
            )
    return _with_scores(docs, union_all(scores), key, text)


def _compute_scores(
    docs: DataFrame, model: TrigramModel, waves: int, key: str, text: str
) -> DataFrame:
    texts = docs.select(col(text).alias("text"), xxhash64(key, text).alias("reference"))
    with limit_arrow_batch_bytes(docs, _CHUNK_BYTES):
        plan = _plan_scoring(texts, model.vocabulary, waves)
        parts = [
            texts.where(pmod("reference", plan.waves) == wave)
            for wave in range(plan.waves)
        ]
        return union_all(stage_and_release(_score(part, model, plan)) for part in parts)


def _with_scores(docs: DataFrame, scores: DataFrame, key: str, text: str) -> DataFrame:
    score_col = unused_column_name(docs, "score")
    join_key = unused_column_name(docs, "reference")
    # Precompute the join key as a column so the text is shuffled only if the caller selects it.
    keyed_docs = docs.withColumn(join_key, xxhash64(key, text))
    scores = scores.select(struct("*").alias(score_col))
    scored = skew_join(
        keyed_docs, scores, col(join_key) == col(score_col)["reference"], "left"
    ).drop(join_key)
    bits = col(score_col)["bits"]
    return scored.withColumns(
        {"bits_per_word": bits, "perplexity": F.pow(lit(2.0), bits)}
    ).drop(score_col)


def flag_by_quantile(
    scored: DataFrame, quantile: float = 0.9, language: str = "lang"
) -> DataFrame:
    """Add `max_perplexity`, the exact per-language `quantile`, and `kept`, which flags rows at or below it.

    Takes the output of `with_perplexity` and reads it twice. Null is treated as a separate language, ties at the
    threshold are all kept, and rows with a null perplexity never are. Each task shuffles one count per distinct score
    and language.
    """
    threshold_col = unused_column_name(scored, "limit")
    language_key = struct(col(language).alias("language"))
    threshold = expr(
        f"percentile_disc({float(quantile)}D) WITHIN GROUP (ORDER BY bits_per_word)"
    )
    thresholds = scored.groupBy(language_key.alias("language")).agg(
        threshold.alias("bits")
    )
    thresholds = stage(
        thresholds.select(struct("language", "bits").alias(threshold_col))
    )
    max_bits = col(threshold_col)["bits"]
    within_threshold = coalesce(col("bits_per_word") <= max_bits, lit(False))
    joined = skew_join(
        scored, thresholds, language_key == col(threshold_col)["language"], "left"
    )
    return joined.withColumns(
        {"max_perplexity": F.pow(lit(2.0), max_bits), "kept": within_threshold}
    ).drop(threshold_col)


def _iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, ...]]:
    for batch in batches:
        yield from chunks(*batch.columns, size=_CHUNK_BYTES)


def _to_block_batch(rows: Iterable[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    schema = pa.struct(
        [
            ("shard", pa.int32()),
            ("lane", pa.int32()),
            ("kind", pa.int32()),
            ("block", pa.binary()),
        ]
    )
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), schema))


def _group_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard id with the indices at which it occurs, in ascending order."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(shards[order]).tolist()
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        yield int(shards[order[start]]), order[start:end]


def _extract_hashes(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams with each hash replaced by `HASHED_WORD_ID` so they pack tightly, and the extracted hashes."""
    return np.minimum(ngrams, kn.HASHED_WORD_ID), ngrams.take(
        np.flatnonzero(ngrams >= kn.HASHED_WORD_ID)
    )


def _restore_hashes(ids: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    ngrams = np.stack(ids)
    ngrams.put(np.flatnonzero(ngrams == kn.HASHED_WORD_ID), hashes)
    return ngrams


def _pack_counts(ngrams: np.ndarray, counts: np.ndarray) -> bytes:
    """Pack n-gram counts into a block. The n-grams are sorted, so context ids are delta-encoded, with wraparound."""
    ids, hashes = _extract_hashes(ngrams)
    return blocks.pack(
        *(np.diff(row, prepend=0) & kn.HASHED_WORD_ID for row in ids[:-1]),
        ids[-1],
        hashes,
        counts,
    )


def _unpack_counts(block: bytes) -> kn.NgramCounts:
    *context_deltas, last_ids, hashes, counts = blocks.unpack(block)
    return (
        _restore_hashes(
            [
                *(np.cumsum(deltas) & kn.HASHED_WORD_ID for deltas in context_deltas),
                last_ids,
            ],
            hashes,
        ),
        counts,
    )


def _fit_vocabulary(
    texts: DataFrame, broadcast_words: int, shard_tokens: int
) -> kn.Vocabulary:
    """Assign ids to the most frequent words. Words with equal counts are either all included or all excluded."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (chunk,) in _iter_text_chunks(batches):
            hashes, sizes = kn.hash_words(chunk)
            hashes, counts = np.unique(hashes.view(np.int64), return_counts=True)
            yield pa.record_batch({"word": hashes, "count": counts})
            yield pa.record_batch(
                {"word": pa.nulls(1, pa.int64()), "count": [np.count_nonzero(sizes)]}
            )

    # The row with a null word holds the count of text boundaries.
    word_counts = texts.mapInArrow(count_words, "word bigint, count bigint")
    word_counts = stage_and_release(
        word_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    # Safe to collect: n tokens produce fewer than sqrt(2n) distinct counts.
    histogram = (
        word_counts.groupBy("count")
        .agg(F.count("word").alias("words"), F.count("*").alias("rows"))
        .toArrow()
    )
    count, num_words, num_rows = (
        column.to_numpy()
        for column in histogram.sort_by([("count", "descending")]).columns
    )
    is_rare = np.cumsum(num_words) > broadcast_words
    frequent = (
        word_counts.dropna()
        .where(col("count") > int(count[is_rare].max(initial=0)))
        .toArrow()
    )
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    reserved_counts = [
        count @ (num_rows - num_words),
        count[is_rare] @ num_words[is_rare],
    ]
    token_offsets = sizes_to_offsets(
        np.concatenate([np.maximum(reserved_counts, 1), frequent["count"].to_numpy()])
    )
    return kn.Vocabulary(
        pd.Index(frequent["word"].to_numpy()),
        token_offsets,
        shard_tokens,
        int(num_words[is_rare].sum()),
    )


def _count_trigrams(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Count trigrams and return one block of counts per shard."""

    def count_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (chunk,) in _iter_text_chunks(batches):
            ngrams, counts = kn.count_ngrams(vocabulary.value.trigrams(chunk)[0])
            groups = _group_by_shard(vocabulary.value.shards(ngrams))
            yield _to_block_batch(
                (shard, 0, _TRIGRAMS, _pack_counts(ngrams[:, idx], counts[idx]))
                for shard, idx in groups
            )

    shard_tokens = vocabulary.value.shard_tokens

    def merge_blocks(
        shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials, num_pending = [], 0
        for block in (block for batch in batches for block in batch["block"]):
            partials.append(_unpack_counts(block.as_py()))
            num_pending += len(partials[-1][1])
            if num_pending > 2 * shard_tokens:
                partials = [kn.merge_counts(partials, 3)]
                num_pending = 0
        yield _to_block_batch(
            [
                (
                    shard[0].as_py(),
                    0,
                    _TRIGRAMS,
                    _pack_counts(*kn.merge_counts(partials, 3)),
                )
            ]
        )

    return (
        texts.mapInArrow(count_chunks, _BLOCK_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_blocks, _BLOCK_SCHEMA)
    )


def _summarise_shards(trigrams: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Compute per-shard count-of-counts: `times` is the number of `n`-grams that end in `word` and have this `count`.

    Bigrams whose middle word is split across shards are listed individually, with `middle`, since their counts are
    partial. Otherwise `middle` is -1, as is the `word` of trigrams, and counts above `MAX_TRACKED_COUNT` share a bin.
    """

    def to_batch(
        n: int,
        middle: np.ndarray | int,
        word: np.ndarray | int,
        count: np.ndarray,
        frequency: np.ndarray | int,
    ):
        columns = [
            column.astype(np.int64)
            for column in np.broadcast_arrays(n, middle, word, count, frequency)
        ]
        return pa.record_batch(columns, ["n", "middle", "word", "count", "times"])

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overflow_bin = kn.MAX_TRACKED_COUNT + 1
        for block in (block for batch in batches for block in batch["block"]):
            ngrams, counts = _unpack_counts(block.as_py())
            yield to_batch(
                3,
                -1,
                -1,
                *np.unique(np.minimum(counts, overflow_bin), return_counts=True),
            )
            (middle, word), counts = kn.count_ngrams(ngrams[[0, -1]])
            is_split = vocabulary.value.is_split(middle)
            yield to_batch(2, middle[is_split], word[is_split], counts[is_split], 1)
            bins, frequencies = kn.count_ngrams(
                np.stack([word[~is_split], np.minimum(counts[~is_split], overflow_bin)])
            )
            yield to_batch(2, -1, *bins, frequencies)

    return trigrams.mapInArrow(
        summarise, "n bigint, middle bigint, word bigint, count bigint, times bigint"
    )


def _smoothing(
    summary: DataFrame,
    continuation_counts: DataFrame,
    split_bigrams: DataFrame,
    num_word_ids: int,
) -> kn.Smoothing:
    frequencies = {n: np.zeros(kn.MAX_TRACKED_COUNT + 1, np.int64) for n in (2, 3)}
    for n, count, frequency in (
        summary.where(col("count") <= kn.MAX_TRACKED_COUNT)
        .groupBy("n", "count")
        .sum("times")
        .collect()
    ):
        frequencies[n][count] = frequency
    frequent = continuation_counts.where(col("word") < kn.HASHED_WORD_ID).toArrow()
    continuations = np.zeros(num_word_ids, np.int64)
    continuations[frequent["word"].to_numpy()] = frequent["continuations"].to_numpy()
    histogram = {
        0: num_word_ids - len(frequent),
        **dict(continuation_counts.groupBy("continuations").count().collect()),
    }
    unigrams = kn.Unigrams.fit(*np.array(sorted(histogram.items())).T)
    trigram_discounts = kn.discounts(frequencies[3])
    bigram_discounts = kn.discounts(frequencies[2])
    probabilities = unigrams.probabilities(continuations)
    split_word_stats = _compute_split_word_stats(split_bigrams, bigram_discounts)
    return kn.Smoothing(
        trigram_discounts, bigram_discounts, unigrams, probabilities, split_word_stats
    )


def _compute_split_word_stats(
    bigrams: DataFrame, discounts: np.ndarray
) -> kn.SplitWordStats:
    """Aggregate the bigram counts of words split across shards. Each has an id and produces at most three rows."""
    grouped = bigrams.groupBy("middle", least("count", lit(kn.MAX_TRACKED_COUNT - 1)))
    sums = grouped.agg(
        F.count("*"), F.sum("count"), expr(f"sum(if(word = {kn.BOUNDARY}, count, 0))")
    ).toArrow()
    word, count, frequency, total, boundary_count = (
        column.to_numpy() for column in sums.columns
    )
    by_count = np.zeros((3, word.max(initial=0) + 2, kn.MAX_TRACKED_COUNT), np.int64)
    by_count[:, word, count] = total, frequency, boundary_count
    return kn.SplitWordStats(
        by_count[0].sum(axis=1), by_count[1] @ discounts, by_count[2].sum(axis=1)
    )


def _fetch_ngram_counts(
    counts: DataFrame,
    trigrams: DataFrame,
    select_ngrams: Callable[[np.ndarray], np.ndarray],
    kind: int,
) -> DataFrame:
    """Look up the n-grams that `select_ngrams` derives from each shard's trigrams, and return their counts as blocks.

    `counts` has the word columns followed by a count column. A large model needs up to two n-grams per trigram, so
    both sides are joined as blocks, bucketed by n-gram hash in the `lane` column.
    """
    n = len(counts.columns) - 1
    num_buckets = max(_PARTS_PER_SHARD, counts.count() // _COUNTS_PER_PART + 1)

    def pack_by_bucket(
        shard: int, block_kind: int, ngrams: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        groups = _group_by_shard(
            mix64(mix64(ngrams[0].view(np.uint64)) + ngrams[-1].view(np.uint64))
            % np.uint64(num_buckets)
        )
        return _to_block_batch(
            (shard, bucket, block_kind, _pack_counts(ngrams[:, idx], values[idx]))
            for bucket, idx in groups
        )

    def build_count_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *ngrams, values = (column.to_numpy() for column in batch.columns)
            yield pack_by_bucket(0, kind, *kn.count_ngrams(np.stack(ngrams), values))

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, _, _, block in _iter_rows(batches):
            ngrams, frequencies = kn.count_ngrams(
                select_ngrams(_unpack_counts(block)[0])
            )
            yield pack_by_bucket(shard, _REQUEST, ngrams, np.zeros_like(frequencies))

    def look_up_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, bucket_rows in groupby(_iter_rows(batches), lambda row: row[1]):
            partials, index = [], None
            for shard, _, block_kind, block in bucket_rows:
                if block_kind != _REQUEST:
                    partials.append(_unpack_counts(block))
                elif partials:
                    if index is None:
                        keys, values = kn.merge_counts(partials, n)
                        index = pd.MultiIndex.from_arrays(list(keys))
                    ngrams, _ = _unpack_counts(block)
                    idx = index.get_indexer(pd.MultiIndex.from_arrays(list(ngrams)))
                    if (matched := idx >= 0).any():
                        yield _to_block_batch(
                            [
                                (
                                    shard,
                                    0,
                                    kind,
                                    _pack_counts(
                                        ngrams[:, matched], values[idx[matched]]
                                    ),
                                )
                            ]
                        )

    combined = counts.mapInArrow(build_count_blocks, _BLOCK_SCHEMA).unionByName(
        trigrams.mapInArrow(build_requests, _BLOCK_SCHEMA)
    )
    return (
        combined.repartition("lane")
        .sortWithinPartitions("lane", "kind")
        .mapInArrow(look_up_counts, _BLOCK_SCHEMA)
    )


def _plan_scoring(texts: DataFrame, vocabulary: Broadcast, waves: int) -> _ScoringPlan:
    """Plan scoring from a sample of the texts. Hot shards are salted, with one task and replica per salt (`lane`)."""

    def count_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (chunk,) in _iter_text_chunks(batches):
            ngrams, text_indices = vocabulary.value.trigrams(chunk)
            is_text_start = ngrams[0] == kn.BOUNDARY
            counts = [
                (
                    shard,
                    len(idx),
                    len(run_offsets(text_indices[idx])) - 1,
                    is_text_start[idx].sum(),
                )
                for shard, idx in _group_by_shard(vocabulary.value.shards(ngrams))
            ]
            yield pa.record_batch(
                list(np.array(counts, np.int64).reshape(-1, len(names)).T), names
            )

    names = ["shard", "requests", "visits", "texts"]
    sampled = texts.select("text").sample(_LOAD_SAMPLE_FRACTION, 0)
    sampled = sampled.mapInArrow(
        count_requests, ", ".join(f"{name} bigint" for name in names)
    )
    shard_stats = stage(
        sampled.groupBy("shard").agg(*(F.sum(name).alias(name) for name in names[1:]))
    )
    num_trigrams, num_lookups, num_texts = shard_stats.selectExpr(
        *(f"nvl(sum({name}), 0)" for name in names[1:])
    ).first()
    waves += waves * _TRIGRAMS_PER_SHARD_LOOKUP * num_lookups // max(num_trigrams, 1)
    requests_per_salt = (
        _LOAD_SAMPLE_FRACTION
        * waves
        * _REQUESTS_PER_SHARD_TOKEN
        * vocabulary.value.shard_tokens
    )
    salt_counts = shard_stats.select(
        "shard", ceil(col("requests") / requests_per_salt).alias("lanes")
    ).where("lanes > 1")
    num_partitions = max(
        shuffle_partitions(texts.sparkSession),
        int(num_texts / _LOAD_SAMPLE_FRACTION / waves) // _TEXTS_PER_RESPONSE_PARTITION
        + 1,
    )
    return _ScoringPlan(waves, dict(salt_counts.collect()), num_partitions)


def _score(texts: DataFrame, model: TrigramModel, plan: _ScoringPlan) -> DataFrame:
    """Compute `bits` per word for each `reference`. Duplicate rows scale cost and word count alike, so cancel out."""
    vocabulary = model.vocabulary
    smoothing = model.smoothing
    salt_counts = plan.lanes
    num_partitions = plan.inboxes

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, references in _iter_text_chunks(batches):
            ngrams, text_indices = vocabulary.value.trigrams(chunk)
            rows = []
            for shard, idx in _group_by_shard(vocabulary.value.shards(ngrams)):
                offsets = run_offsets(text_indices[idx])
                text_refs = references.to_numpy().view(np.uint64)[
                    text_indices[idx[offsets[:-1]]]
                ]
                ids, hashes = _extract_hashes(ngrams.take(idx, axis=1))
                block = blocks.pack(*ids, hashes, text_refs, np.diff(offsets))
                rows.append(
                    (
                        shard,
                        (int(text_refs[0]) >> 32) % salt_counts.get(shard, 1),
                        _REQUEST,
                        block,
                    )
                )
            yield _to_block_batch(rows)

    def replicate_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, _, kind, block in _iter_rows(batches):
            for salt in range(salt_counts.get(shard, 1)):
                yield _to_block_batch([(shard, salt, kind, block)])

    def build_responses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(
            _score_requests(_iter_rows(batches), smoothing.value), _RESULTS_PER_RESPONSE
        ):
            yield _build_response_batch(
                *map(np.concatenate, zip(*results, strict=True)), num_partitions
            )

    combined = model.shards.mapInArrow(replicate_shards, _BLOCK_SCHEMA).unionByName(
        texts.mapInArrow(build_requests, _BLOCK_SCHEMA)
    )
    joined = combined.repartition("shard", "lane").sortWithinPartitions(
        "shard", "lane", "kind"
    )
    # All responses for a text share one `inbox`, so they are aggregated without another shuffle.
    responses = joined.mapInArrow(build_responses, _RESPONSE_SCHEMA).groupBy("inbox")
    costs = responses.applyInArrow(
        _aggregate_responses, "reference bigint, cost bigint, words bigint"
    )
    return costs.select(
        "reference",
        F.round(col("cost") / col("words") / _UNITS_PER_BIT, 3).alias("bits"),
    )


def _score_requests(
    rows: Iterator[tuple], smoothing: kn.Smoothing
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each request, yield its text references with each text's trigram cost and trigram count in this shard."""
    for _, shard_rows in groupby(rows, lambda row: row[:2]):
        counts = {_TRIGRAMS: [], _SPLIT_BIGRAMS: [], _RARE_WORDS: []}
        shard = None
        for _, _, kind, block in shard_rows:
            if kind != _REQUEST:
                counts[kind].append(_unpack_counts(block))
                continue
            shard = shard or kn.Shard(*counts.values(), smoothing)
            *ids, hashes, text_refs, sizes = blocks.unpack(block)
            bits = -np.log2(shard.factors(_restore_hashes(ids, hashes)))
            yield text_refs, group_sums(
                np.rint(bits * _UNITS_PER_BIT).astype(np.int64), sizes_to_offsets(sizes)
            ), sizes


def _sum_by_text(
    text_refs: np.ndarray, costs: np.ndarray, sizes: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct `text_refs` with their summed `costs` and `sizes`."""
    order = np.argsort(text_refs)
    offsets = run_offsets(text_refs[order])
    return [
        text_refs[order[offsets[:-1]]],
        group_sums(costs[order], offsets),
        group_sums(sizes[order], offsets),
    ]


def _build_response_batch(
    text_refs: np.ndarray, costs: np.ndarray, sizes: np.ndarray, num_partitions: int
) -> pa.RecordBatch:
    """Sum `costs` and `sizes` per text and pack them into one block per response partition."""
    text_refs, costs, sizes = _sum_by_text(text_refs, costs, sizes)
    # A partial cost is negative when one shard corrects a cost contributed by another.
    columns = (
        text_refs.view(np.uint64),
        np.abs(costs),
        (costs < 0).astype(np.int64),
        sizes,
    )
    groups = list(
        _group_by_shard(mix64(text_refs.view(np.uint64)) % np.uint64(num_partitions))
    )
    packed = pa.array(
        [blocks.pack(*(column[idx] for column in columns)) for _, idx in groups],
        pa.binary(),
    )
    return pa.record_batch(
        {
            "inbox": pa.array([partition for partition, _ in groups], pa.int32()),
            "block": packed,
        }
    )


def _aggregate_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate responses into one row per text, incrementally so memory doesn't grow with the number of shards."""

    def merge_partials(partials: list) -> list[np.ndarray]:
        return _sum_by_text(*map(np.concatenate, zip(*partials, strict=True)))

    partials, num_pending = [], 0
    for block in (block for batch in batches for block in batch["block"]):
        text_refs, costs, is_negative, sizes = blocks.unpack(block.as_py())
        partials.append([text_refs, np.where(is_negative, -costs, costs), sizes])
        num_pending += len(text_refs)
        if num_pending > _TEXTS_PER_RESPONSE_PARTITION:
            partials, num_pending = [merge_partials(partials)], 0
    yield pa.record_batch(merge_partials(partials), ["reference", "cost", "words"])


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield tuple(value.as_py() for value in row)
