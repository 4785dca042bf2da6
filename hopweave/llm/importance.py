"""Importance resampling towards a target distribution (Xie, Santurkar, Ma and Liang, 2023).

The corpus and the target are each modelled as a bag of hashed word n-grams. A document's weight is the mean
target-to-corpus log-likelihood ratio of its n-grams. Gumbel top-k sampling on these weights selects documents without
replacement. Logarithms are stored as fixed-point integers (thousandths), so sums do not depend on summation order.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    floor,
    isnull,
    lit,
    ln,
    struct,
    substring,
    when,
    xxhash64,
)

from hopweave.llm.batches import chunked_udf, chunks
from hopweave.llm.columns import seeded_digest, with_struct_fields
from hopweave.operators.ordered import number_rows
from hopweave.plans.shipping import ship_package
from hopweave.plans.staging import stage

_FIXED_POINT_SCALE = 1000
# Lowercases ASCII letters and replaces non-alphanumeric ASCII with spaces. Multi-byte characters are unchanged.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
# Long texts are processed in chunks of about this size, since a word list uses far more memory than the raw bytes.
_STRETCH_BYTES = 1 << 18
_IMPORTANCE_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "n_features", "weight")]
)


class HashedNgramFeatures(NamedTuple):
    """Feature hashing for space-joined n-grams of 1 to `longest` words, using CRC-32 modulo `buckets`."""

    longest: int = 2
    buckets: int = 10_000

    def of(self, text: bytes | None) -> Iterator[tuple[int, list[int]]]:
        """For each chunk of the text, yield its word count and the buckets of the n-grams that end in it."""
        normalized = (text or b"").translate(_NORMALIZATION_TABLE) + b" "
        n_buckets = self.buckets
        start, overlap = 0, []
        while start < len(normalized):
            end = (
                normalized.index(b" ", min(start + _STRETCH_BYTES, len(normalized) - 1))
                + 1
            )
            words = overlap + normalized[start:end].split()
            checksums = list(map(zlib.crc32, words))
            ngram_hashes = checksums[len(overlap) :]
            for offset in range(1, self.longest):
                # Extend each checksum incrementally with a space and the next word to avoid building n-gram strings.
                checksums = list(
                    map(
                        zlib.crc32,
                        words[offset:],
                        map(zlib.crc32, repeat(b" "), checksums),
                    )
                )
                ngram_hashes += checksums[max(len(overlap) - offset, 0) :]
            yield len(words) - len(overlap), [
                checksum % n_buckets for checksum in ngram_hashes
            ]
            start = end
            overlap = words[max(len(words) - self.longest + 1, 0) :]


class ImportanceModel(NamedTuple):
    """A fitted model, where `gains` holds the target-to-corpus log-likelihood ratio of each bucket."""

    features: HashedNgramFeatures
    gains: list[int]


def count_features(
    docs: DataFrame, features: HashedNgramFeatures, text: str = "text"
) -> DataFrame:
    """Count the `occurrences` of each non-empty `bucket` in all texts. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for (texts,) in chunks(batch.column(0)):
                for text_bytes in texts.to_pylist():
                    for _, buckets in features.of(text_bytes):
                        counts.update(buckets)
        columns = [
            pa.array(values, pa.int64())
            for values in (list(counts), list(counts.values()))
        ]
        yield pa.record_batch(columns, ["bucket", "occurrences"])

    ship_package(docs.sparkSession)
    partial_counts = docs.select(col(text).cast("binary")).mapInArrow(
        count_partition, "bucket bigint, occurrences bigint"
    )
    return partial_counts.groupBy("bucket").agg(
        F.sum("occurrences").alias("occurrences")
    )


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    text: str = "text",
) -> ImportanceModel:
    """Fit per-bucket log-likelihood ratios of `target` to `docs`, with add-one smoothing on both.

    Duplicate rows are counted each time. An input with no words, such as an empty table, gets a uniform distribution.
    """
    if features.longest < 1 or features.buckets < 1:
        raise ValueError("features need at least one word and one bucket")
    corpus_counts, target_counts = (
        Counter(dict(count_features(df, features, text).collect()))
        for df in (docs, target)
    )
    corpus_total, target_total = (
        float(counts.total() + features.buckets)
        for counts in (corpus_counts, target_counts)
    )
    ratios = [
        (target_counts[bucket] + 1)
        * corpus_total
        / ((corpus_counts[bucket] + 1) * target_total)
        for bucket in range(features.buckets)
    ]
    return ImportanceModel(
        features, [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]
    )


def with_importance(
    docs: DataFrame, model: ImportanceModel, text: str = "text"
) -> DataFrame:
    """Add `n_words`, `n_features` and `weight`, the mean log-likelihood ratio of the text's features, rounded down.

    A word is a sequence of ASCII letters, digits and non-ASCII characters. Texts are never truncated. Null texts and
    texts with no words get 0 in all three columns. No shuffle is needed.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_text(text_bytes: bytes | None) -> tuple[int, int, int]:
        features, log_ratios = broadcast_model.value
        n_words = n_features = total = 0
        for word_count, buckets in features.of(text_bytes):
            n_words += word_count
            n_features += len(buckets)
            total += sum([log_ratios[bucket] for bucket in buckets])
        return n_words, n_features, total // max(n_features, 1)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [score_text(text_bytes) for text_bytes in texts.to_pylist()],
            _IMPORTANCE_TYPE,
        )

    importance_udf = chunked_udf(
        score_batch, "n_words bigint, n_features bigint, weight bigint"
    )
    return with_struct_fields(docs, importance_udf(col(text).cast("binary")))


def sample_by_importance(
    weighted: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    key: str = "doc_id",
    tie_break: Sequence[Column] = (),
) -> DataFrame:
    """Add a Gumbel-perturbed `score` and a sample `rank` (null if not sampled) to the output of `with_importance`.

    Samples `percent` percent of the rows with at least `min_words` words, rounded down. The noise depends only on
    `seed` and the key, with a null key treated as empty. Ties are broken by ascending key, nulls last, and then by
    `tie_break`. Duplicate rows are sampled like any others and ranked consecutively. Empty input returns an empty
    DataFrame.

    The rows are materialised once, so drop unneeded columns first. Only rows at or above the cutoff score are sorted,
    using range partitioning.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    uniform = (
        conv(substring(seeded_digest(seed, key), 1, 8), 16, 10).cast("double") + 0.5
    ) / 2**32
    noise = floor(-_FIXED_POINT_SCALE * ln(-ln(uniform)))
    scored = stage(
        weighted.withColumns(
            {"score": col("weight") + noise, "rank": lit(None).cast("bigint")}
        )
    )

    is_eligible = col("n_words") >= min_words
    quota, cutoff = _compute_quota_and_cutoff(scored.where(is_eligible), percent)
    if quota == 0:
        return scored
    is_candidate = is_eligible & (col("score") >= cutoff)
    sort_key = struct(-col("score"), isnull(key), key, *tie_break)
    candidates = scored.where(is_candidate).select(
        struct("*").alias("row"), sort_key.alias("order")
    )
    ranked = number_rows(candidates, "place", ["order"]).select(
        col("row")
        .withField("rank", when(col("place") <= quota, col("place")))
        .alias("row")
    )
    return ranked.select("row.*").union(scored.where(~is_candidate))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the sampled rows of `docs`, with their text and the `with_importance` and `sample_by_importance` columns.

    Ties on score and key are broken by text hash.
    """
    weighted = with_importance(docs, fit_importance(docs, target, text=text), text)
    return sample_by_importance(
        weighted, percent, min_words, seed, key, [xxhash64(text)]
    ).where("rank IS NOT NULL")


def _compute_quota_and_cutoff(
    eligible: DataFrame, percent: int
) -> tuple[int, int | None]:
    """Return the number of rows to sample and the lowest score in the sample.

    The histogram is safe to collect: scores are fixed-point logarithms (thousandths) of 64-bit counts, so there are at
    most about 110,000 distinct values.
    """
    histogram = sorted(eligible.groupBy("score").count().collect(), reverse=True)
    quota = remaining = sum(n_rows for _, n_rows in histogram) * percent // 100
    for score, n_rows in histogram:
        remaining -= n_rows
        if remaining <= 0:
            return quota, score
    return 0, None
