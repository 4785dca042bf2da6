"""Per-shard computations for an interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998).

Frequent words are encoded by id and all others by hash. N-grams are stored as the columns of an array whose rows are
(middle, first, last) or (middle, last). Both contexts of a trigram contain its middle word, so sharding by that word
co-locates them. A frequent middle word is split across shards, each of which receives only the bigrams it uses.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from hopweave.llm.batches import (
    chunks,
    group_sums,
    mix64,
    sizes_to_offsets,
    owners,
    run_offsets,
    split_words,
)

# Word ids are below this value and word hashes are at or above it. It also serves as the bit mask for ids.
HASHED_WORD_ID = (1 << 21) - 1
# Reserved ids for the start or end of a text, and for words not seen in the training corpus.
BOUNDARY, UNKNOWN = 0, 1
RESERVED_IDS = 2
# Discounts are estimated from the n-gram counts of counts, up to this count.
MAX_TRACKED_COUNT = 4

# Discounts for counts of 0, 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = np.array([0.0, 0.5, 1.0, 1.5])
# An n-gram is packed into one key of shard-local ids: the context in the high bits, the last word in these low bits.
_WORD_BITS = 32
# Texts are split into words in chunks of this many bytes, so that the working arrays fit in the CPU cache.
_SPLIT_BYTES = 256 << 10

# Sorted, distinct n-grams and their counts.
NgramCounts = tuple[np.ndarray, np.ndarray]


class Vocabulary(NamedTuple):
    """Hashes of the frequent words in descending frequency order, and the mapping from trigrams to shards.

    Each word gets a contiguous range (`stretches`) sized by its training token count, and the combined range is
    partitioned into equal-sized shards. A trigram falls in its middle word's range, at an offset hashed from its first
    word. This balances the shards, spreads a frequent word over many of them, and co-locates trigrams with the same
    context. The `rare_words` have no id, so each is hashed to a single offset in the range of `UNKNOWN`.
    """

    words: pd.Index
    stretches: np.ndarray
    shard_tokens: int
    rare_words: int

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all trigrams and their text indices. A text with words has one per word, plus one for its end."""
        hashes, sizes = hash_words(texts)
        offsets = sizes_to_offsets(sizes + (sizes > 0))
        ids = self.words.get_indexer(hashes.view(np.int64)) + RESERVED_IDS
        if self.rare_words:
            unknown_idx = np.flatnonzero(ids == UNKNOWN)
            ids[unknown_idx] = np.maximum(
                (hashes[unknown_idx] >> np.uint64(1)).view(np.int64), HASHED_WORD_ID
            )
        last = np.insert(ids, np.cumsum(sizes)[sizes > 0], BOUNDARY)
        middle = np.roll(last, 1)
        first = np.where(middle == BOUNDARY, BOUNDARY, np.roll(last, 2))
        return np.stack([middle, first, last]), owners(offsets)

    def shards(self, trigrams: np.ndarray) -> np.ndarray:
        middle, first, _ = trigrams
        is_hashed = middle >= HASHED_WORD_ID
        range_id = np.where(is_hashed, UNKNOWN, middle)
        seed = np.where(is_hashed, middle, first)
        start = self.stretches[range_id]
        offset = (mix64(seed.view(np.uint64)) >> np.uint64(1)).view(np.int64) % (
            self.stretches[range_id + 1] - start
        )
        return (start + offset) // self.shard_tokens

    def is_split(self, words: np.ndarray) -> np.ndarray:
        """Return whether each word spans multiple shards when used as a middle word."""
        is_hashed = words >= HASHED_WORD_ID
        ids = np.where(is_hashed, UNKNOWN, words)
        range_start = self.stretches[ids]
        range_end = self.stretches[ids + 1] - 1
        return ~is_hashed & (
            range_start // self.shard_tokens != range_end // self.shard_tokens
        )

    def split_bigrams(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the trigrams' leading and trailing bigrams, keeping only bigrams that start with a split word."""
        bigrams = np.hstack([trigrams[[1, 0]], trigrams[[0, 2]]])
        return bigrams[:, self.is_split(bigrams[0])]


class Unigrams(NamedTuple):
    """Interpolates continuation counts with the uniform distribution by adding `floor` to each discounted count."""

    discounts: np.ndarray
    floor: float
    total: int

    @classmethod
    def fit(cls, counts: np.ndarray, n_words: np.ndarray) -> "Unigrams":
        """Fit on a full vocabulary in which `n_words[i]` words have the continuation count `counts[i]`."""
        if not counts.any():
            return cls(_FALLBACK_DISCOUNTS, 1.0, int(n_words.sum()))
        unigram_discounts = discounts(
            np.bincount(
                np.minimum(counts, MAX_TRACKED_COUNT + 1),
                n_words,
                MAX_TRACKED_COUNT + 1,
            )
        )
        return cls(
            unigram_discounts,
            unigram_discounts[np.minimum(counts, MAX_TRACKED_COUNT - 1)]
            @ n_words
            / n_words.sum(),
            int(counts @ n_words),
        )

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return (
            counts
            - self.discounts[np.minimum(counts, MAX_TRACKED_COUNT - 1)]
            + self.floor
        ) / self.total


class SplitWordStats(NamedTuple):
    """Total count, total discount and end-of-text count of the bigrams starting with each split word, indexed by id.

    Entries for other words are zero, and the last entry covers all higher ids.
    """

    totals: np.ndarray
    discounted: np.ndarray
    endings: np.ndarray


class Smoothing(NamedTuple):
    """Parameters shared by all shards: discounts, the unigram model, its probability per id, and `SplitWordStats`."""

    trigram_discounts: np.ndarray
    bigram_discounts: np.ndarray
    unigrams: Unigrams
    id_probabilities: np.ndarray
    split_words: SplitWordStats


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of one or more texts, and the word count of each text."""
    parts = [split_words(part) for (part,) in chunks(texts, size=_SPLIT_BYTES)]
    return np.concatenate([part.hashes for part in parts]), np.concatenate(
        [np.diff(part.offsets) for part in parts]
    )


def count_ngrams(ngrams: np.ndarray, counts: np.ndarray | None = None) -> NgramCounts:
    """Count the occurrences of each distinct n-gram, or sum its `counts` if given."""
    keys = _sort_keys(ngrams)
    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    return ngrams.take(order[runs[:-1]], axis=1), (
        np.diff(runs) if counts is None else group_sums(counts[order], runs)
    )


def _sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Encode each n-gram as an order-preserving integer key. Sorting these is much faster than sorting word by word."""
    keys = np.zeros(ngrams.shape[1], np.int64)
    for words in ngrams:
        codes = words.copy()
        hashed_idx = np.flatnonzero(words >= HASHED_WORD_ID)
        codes[hashed_idx] = 0
        codes[hashed_idx] = codes.max(initial=0) + 1 + _dense_ranks(words[hashed_idx])
        radix = int(codes.max(initial=0)) + 1
        if keys.max(initial=0) >= np.iinfo(np.int64).max // radix:
            keys = _dense_ranks(keys)
        keys *= radix
        keys += codes
    return keys


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def merge_counts(parts: list[NgramCounts], n: int) -> NgramCounts:
    """Merge partial `n`-gram counts by summing them."""
    if len(parts) == 1:
        return parts[0]
    empty_counts = np.zeros((n, 0), np.int64), np.zeros(0, np.int64)
    return count_ngrams(
        *(
            np.concatenate(column, axis=-1)
            for column in zip(empty_counts, *parts, strict=True)
        )
    )


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+, where `counts_of_counts[k]` n-grams have count k."""
    n = counts_of_counts[1 : MAX_TRACKED_COUNT + 1].astype(float)
    if np.any(n == 0):
        return _FALLBACK_DISCOUNTS
    k = np.arange(1, MAX_TRACKED_COUNT)
    estimates = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
    return (
        np.concatenate([[0.0], estimates])
        if np.all(estimates > 0)
        else _FALLBACK_DISCOUNTS
    )


class Order:
    """Discounted probabilities and context backoff weights for a shard's n-grams of a single order."""

    def __init__(
        self, keys: np.ndarray, counts: np.ndarray, order_discounts: np.ndarray
    ):
        context_offsets = run_offsets(keys >> _WORD_BITS)
        context_ids = owners(context_offsets)
        totals = group_sums(counts, context_offsets)
        ngram_discounts = order_discounts[np.minimum(counts, MAX_TRACKED_COUNT - 1)]
        # Append a sentinel that matches no key, to handle lookups past either end of the array.
        self._keys = np.append(keys, -1)
        self._shares = np.append((counts - ngram_discounts) / totals[context_ids], 0)
        self._left_over = np.append(
            (np.bincount(context_ids, ngram_discounts) / totals)[context_ids], 1
        )

    def interpolate(
        self, keys: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each n-gram's last word, interpolated with the next lower order."""
        # Binary searches for sorted keys follow mostly the same path, which improves CPU cache locality.
        order = np.argsort(keys)
        positions = np.empty_like(order)
        positions[order] = np.searchsorted(self._keys[:-1], keys[order])
        positions -= self._keys[positions] >> _WORD_BITS != keys >> _WORD_BITS
        nearest_keys = self._keys[positions]
        backoff_weights = np.where(
            nearest_keys >> _WORD_BITS == keys >> _WORD_BITS,
            self._left_over[positions],
            1,
        )
        return (
            np.where(nearest_keys == keys, self._shares[positions], 0)
            + backoff_weights * lower_order_probs
        )


class Shard:
    """Scores the trigrams of one shard.

    `split_bigrams` holds the global continuation counts of the bigrams that occur in the shard's trigrams and start
    with a split word. `rare_words` holds the global continuation counts of all hashed words in those trigrams.
    """

    def __init__(
        self,
        trigrams: list[NgramCounts],
        split_bigrams: list[NgramCounts],
        rare_words: list[NgramCounts],
        smoothing: Smoothing,
    ):
        (hashes,), continuation_counts = merge_counts(rare_words, 1)
        self._hashes = pd.Index(hashes)
        self._smoothing = smoothing
        self._ids = len(smoothing.id_probabilities)
        rare_probs = smoothing.unigrams.probabilities(continuation_counts)
        self._unigrams = np.concatenate([smoothing.id_probabilities, rare_probs])

        ngrams, counts = merge_counts(trigrams, 3)
        middle, first, last = self._numbers(ngrams)
        contexts = middle << _WORD_BITS | first
        runs = run_offsets(contexts)
        self._contexts = pd.Index(contexts[runs[:-1]])
        self._trigrams = Order(
            owners(runs) << _WORD_BITS | last, counts, smoothing.trigram_discounts
        )

        keys, counts = np.unique(middle << _WORD_BITS | last, return_counts=True)
        self._bigrams = Order(keys, counts, smoothing.bigram_discounts)

        ngrams, counts = merge_counts(split_bigrams, 2)
        middle, last = self._numbers(ngrams)
        self._split_keys = pd.Index(middle << _WORD_BITS | last)
        self._split_counts = np.append(counts, 0)

    def factors(self, trigrams: np.ndarray) -> np.ndarray:
        """Return one factor per trigram, such that the product over a full text is that text's probability.

        Each factor is the trigram's probability, except that a term its shard may lack is deferred to the next trigram,
        whose shard has it: the bigram probability after a split word, or else the unigram probability of a hashed word.
        A shard that lacks this term has no higher-order n-gram containing it, so its placeholder value cancels out.
        """
        middle, first, last = self._numbers(trigrams)
        is_middle_hashed, _, is_last_hashed = trigrams >= HASHED_WORD_ID
        deferred_to_next = np.where(is_last_hashed, self._unigrams[last], 1)
        deferred_from_prev = np.where(is_middle_hashed, self._unigrams[middle], 1)

        is_split = self._is_split(middle)
        bigram_probs = self._unigrams[last]
        keys = middle << _WORD_BITS | last
        bigram_probs[~is_split] = self._bigrams.interpolate(
            keys[~is_split], bigram_probs[~is_split]
        )
        bigram_probs[is_split] = self._after_split(middle[is_split], last[is_split])
        deferred_to_next = np.where(
            is_split & (last != BOUNDARY), bigram_probs, deferred_to_next
        )
        is_split = self._is_split(first) & (middle != BOUNDARY)
        deferred_from_prev[is_split] = self._after_split(
            first[is_split], middle[is_split]
        )

        context_ids, found = _lookup_positions(
            self._contexts, middle << _WORD_BITS | first
        )
        found = np.flatnonzero(found)
        probs = bigram_probs.copy()
        probs[found] = self._trigrams.interpolate(
            context_ids[found] << _WORD_BITS | last[found], bigram_probs[found]
        )
        return probs * deferred_from_prev / deferred_to_next

    def _is_split(self, words: np.ndarray) -> np.ndarray:
        return self._smoothing.split_words.totals.take(words, mode="clip") > 0

    def _after_split(self, words: np.ndarray, next_words: np.ndarray) -> np.ndarray:
        """Return the bigram probability of each next word given the preceding split word."""
        totals, discount_totals, end_counts = (
            values[words] for values in self._smoothing.split_words
        )
        positions, found = _lookup_positions(
            self._split_keys, words << _WORD_BITS | next_words
        )
        counts = np.where(
            next_words == BOUNDARY, end_counts, found * self._split_counts[positions]
        )
        discounted_counts = (
            counts
            - self._smoothing.bigram_discounts[
                np.minimum(counts, MAX_TRACKED_COUNT - 1)
            ]
        )
        return (
            discounted_counts + discount_totals * self._unigrams[next_words]
        ) / totals

    def _numbers(self, ngrams: np.ndarray) -> np.ndarray:
        """Map hashed words to order-preserving local ids after the vocabulary ids, or `UNKNOWN` if not in the shard."""
        hashed_idx = np.flatnonzero(ngrams >= HASHED_WORD_ID)
        if not len(hashed_idx):
            return ngrams
        positions, found = _lookup_positions(self._hashes, ngrams.take(hashed_idx))
        local_ids = ngrams.copy()
        local_ids.put(hashed_idx, np.where(found, self._ids + positions, UNKNOWN))
        return local_ids


def _lookup_positions(
    index: pd.Index, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each value in a hash index, and a mask of the values that were found."""
    positions = index.get_indexer(values)
    return positions, positions >= 0
