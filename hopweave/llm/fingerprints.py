"""Document fingerprints using improved consistent weighted sampling (Ioffe, 2010).

Each text is a bag of words weighted by count times byte length, which down-weights short function words. The
probability that two texts match in a given sample equals their generalised Jaccard similarity: the sum of the
per-word minimum weights divided by the sum of the per-word maximum weights.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, length, lit, regexp_extract_all, zip_with

from hopweave.functions.columns import ColumnOrName, as_column, sql_name
from hopweave.llm.batches import (
    GOLDEN_RATIO_64,
    chunked_udf,
    distinct_per_group,
    mix64,
    split_words,
    struct_array,
)
from hopweave.llm.columns import with_struct_fields

DEFAULT_NUM_SAMPLES = 64

_HEX_DIGITS_PER_SAMPLE = 8
_UNIFORM_BITS = 21


def with_fingerprints(
    docs: DataFrame,
    samples: int = DEFAULT_NUM_SAMPLES,
    seed: int = 0,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a `fingerprint` column with `samples` weighted MinHash samples of the full `text`, eight hex digits each.

    The fingerprint depends only on the text's words, ignoring ASCII case, so identical texts have the same fingerprint
    in any corpus. Null, empty and blank texts get an all-zero fingerprint. Empty input returns an empty DataFrame, and
    no shuffle is needed. To fingerprint other or multiple text columns, map input to output names in `columns`.
    """
    input_cols, output_cols = zip(
        *(columns or {"text": "fingerprint"}).items(), strict=True
    )

    def fingerprint_batch(*texts: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(texts).fill_null("").dictionary_encode()
        fingerprints = _compute_fingerprints(encoded.dictionary, samples, seed).take(
            encoded.indices
        )
        n_rows = len(texts[0])
        return struct_array(
            **{
                name: fingerprints.slice(i * n_rows, n_rows)
                for i, name in enumerate(output_cols)
            }
        )

    result_type = ", ".join(f"{sql_name(name)} string" for name in output_cols)
    return with_struct_fields(
        docs, chunked_udf(fingerprint_batch, result_type)(*input_cols)
    )


def fingerprint_similarity(left_col: ColumnOrName, right_col: ColumnOrName) -> Column:
    """Return the fraction of matching samples in two fingerprints, from 0 to 1, or null if either is null."""
    sample_pattern = lit(f".{{{_HEX_DIGITS_PER_SAMPLE}}}")
    left, right = (
        regexp_extract_all(as_column(col), sample_pattern, 0)
        for col in (left_col, right_col)
    )
    n_matches = array_size(
        F.filter(zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match)
    )
    return n_matches * _HEX_DIGITS_PER_SAMPLE / length(as_column(left_col))


def _compute_fingerprints(texts: pa.Array, samples: int, seed: int) -> pa.Array:
    words = split_words(texts)
    vocabulary = pa.array(words.hashes).dictionary_encode()
    word_ids = vocabulary.indices.to_numpy()
    hashes = vocabulary.dictionary.to_numpy()
    byte_lengths = np.zeros(len(hashes), np.int64)
    byte_lengths[word_ids] = words.byte_lengths
    terms, counts, offsets = distinct_per_group(word_ids, words.offsets)
    # Most (word, count) pairs occur in many texts, so deduplicate them and sample each once per chunk.
    pairs = pa.array(counts << 32 | terms).dictionary_encode()
    counts, terms = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
    term_indices = pairs.indices.to_numpy().astype(np.int64)
    signatures = weighted_minhash(
        hashes[terms],
        counts * byte_lengths[terms],
        term_indices,
        offsets,
        samples,
        seed,
    )
    return pa.array(
        [row.tobytes().hex() for row in signatures.astype(">u4")], pa.string()
    )


def weighted_minhash(
    terms: np.ndarray,
    weights: np.ndarray,
    term_indices: np.ndarray,
    offsets: np.ndarray,
    samples: int,
    seed: int = 0,
) -> np.ndarray:
    """Compute a weighted MinHash signature for each bag of terms, as a row of 32-bit samples.

    Bag i contains the terms at `term_indices[offsets[i]:offsets[i + 1]]`. `terms` are 64-bit hashes and `weights` must
    be positive. For a given seed, random values depend only on the term and the sample index, which makes sampling
    consistent across bags.
    """
    nonempty_bags = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(offsets) - 1, samples), np.uint32)
    log_weights = np.log(weights).astype(np.float32)
    sample_seeds = mix64(
        np.arange(1, samples + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        + mix64(np.array([seed % 2**64], np.uint64))
    )
    for i, sample_seed in enumerate(sample_seeds):
        first_hash = mix64(terms ^ sample_seed)
        second_hash = mix64(first_hash + GOLDEN_RATIO_64)
        # The negative log of the product of two uniform variates follows Gamma(2, 1).
        step = -np.log(
            _bits_to_uniform(first_hash, 0) * _bits_to_uniform(first_hash, 1)
        )
        scale = -np.log(
            _bits_to_uniform(second_hash, 0) * _bits_to_uniform(second_hash, 1)
        )
        shift = _bits_to_uniform(first_hash, 2)
        level = np.floor(log_weights / step + shift)
        cost = scale * np.exp(step * (shift - level - 1))
        # Positive floats sort like their bit patterns, so with the cost packed into the high bits, a single min
        # reduction selects the sample of the lowest-cost term.
        sample = (
            second_hash + level.astype(np.int64).view(np.uint64)
        ) * GOLDEN_RATIO_64 >> np.uint64(32)
        packed = cost.view(np.uint32).astype(np.uint64) << np.uint64(32) | sample
        signatures[nonempty_bags, i] = np.minimum.reduceat(
            packed.take(term_indices), offsets[nonempty_bags]
        )
    return signatures


def _bits_to_uniform(bits: np.ndarray, field_index: int) -> np.ndarray:
    """Convert one of three bit fields in a random 64-bit value to a uniform variate in the open interval (0, 1)."""
    field = (bits >> np.uint64(field_index * _UNIFORM_BITS)).astype(
        np.uint32
    ) & np.uint32((1 << _UNIFORM_BITS) - 1)
    return (field.astype(np.float32) + np.float32(0.5)) * np.float32(
        2.0**-_UNIFORM_BITS
    )
