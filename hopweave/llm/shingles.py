"""Word shingle sets and their segmentation for a partition-based similarity join."""

from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from hopweave.llm.batches import (
    GOLDEN_RATIO_64,
    chunked_udf,
    distinct_per_group,
    group_sums,
    list_array,
    mix64,
    sizes_to_offsets,
    owners,
    places,
    split_words,
    struct_array,
)


@dataclass(frozen=True)
class ShingleConfig:
    """Settings for matching sets of `width`-word shingles with a Jaccard similarity of at least `percent` percent.

    Matching sets differ by at most `slack(size)` shingles, where `size` is that of the smaller set. Sizes are bucketed
    into bands wide enough that a match is in the same or an adjacent band. Each band hash-partitions the shingle space
    into more segments than its maximum slack, so two matching sets have some identical segments in the smaller set's
    band. A segment's key is the sum of its shingle hashes plus a constant derived from its band and index.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 1 <= self.percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100")

    def slack(self, size: np.ndarray) -> np.ndarray:
        return size * (100 - self.percent) // self.percent

    def sketch(self, text_col: str) -> Column:
        """Return a text's shingle set `size`, 128-bit `digest` and `divisions`, one per band that may hold a match.

        Each division has the `band`, whether it is the set's `own` band, the segment `keys`, and the minimum number
        of keys that any match must share (`needed`).
        """

        def sketch(texts: pa.Array) -> pa.Array:
            shingles, offsets = self._sets(texts)
            sizes = np.diff(offsets)
            own_bands = np.searchsorted(self._band_tops, sizes)
            probes_lower_band = (own_bands > 0) & (
                sizes * self.percent <= 100 * self._band_tops[own_bands - 1]
            )
            division_offsets = sizes_to_offsets(
                (sizes > 0).astype(int) + probes_lower_band
            )
            set_ids = owners(division_offsets)
            bands = own_bands[set_ids] - places(division_offsets)
            replicated_offsets = sizes_to_offsets(sizes[set_ids])
            replicated_shingles = shingles[
                np.repeat(offsets[set_ids], sizes[set_ids]) + places(replicated_offsets)
            ]
            keys, key_offsets, _ = self._divide(
                replicated_shingles, replicated_offsets, bands
            )
            divisions = struct_array(
                band=bands,
                own=bands == own_bands[set_ids],
                needed=np.diff(key_offsets)
                - self.slack(np.minimum(sizes[set_ids], self._band_tops[bands])),
                keys=list_array(keys.view(np.int64), key_offsets),
            )
            hash_sums = np.column_stack(
                [group_sums(shingles, offsets), group_sums(mix64(shingles), offsets)]
            )
            digests = pa.array([row.tobytes() for row in hash_sums], pa.binary())
            return struct_array(
                size=sizes,
                digest=digests,
                divisions=list_array(divisions, division_offsets),
            )

        division_type = (
            "struct<band: bigint, own: boolean, needed: bigint, keys: array<bigint>>"
        )
        return chunked_udf(
            sketch, f"size bigint, digest binary, divisions array<{division_type}>"
        )(text_col)

    def segment_keys(self, text_col: str, band_col: str) -> Column:
        """Return a text's segment keys for the given band, in segment order."""

        def segment_keys(texts: pa.Array, bands: pa.Array) -> pa.Array:
            keys, key_offsets, _ = self._divide(*self._sets(texts), bands.to_numpy())
            return list_array(keys.view(np.int64), key_offsets)

        return chunked_udf(segment_keys, "array<bigint>")(text_col, band_col)

    def deletion_keys(self, text_col: str, band_col: str) -> Column:
        """Return each shingle's `segment` in the given band and that segment's `key` with the shingle removed."""

        def deletion_keys(texts: pa.Array, bands: pa.Array) -> pa.Array:
            shingles, offsets = self._sets(texts)
            keys, key_offsets, key_idx = self._divide(
                shingles, offsets, bands.to_numpy()
            )
            segments = (key_idx - key_offsets[owners(offsets)]).astype(np.int32)
            return list_array(
                struct_array(
                    segment=segments, key=(keys[key_idx] - shingles).view(np.int64)
                ),
                offsets,
            )

        return chunked_udf(deletion_keys, "array<struct<segment: int, key: bigint>>")(
            text_col, band_col
        )

    def shingles(self, text_col: str) -> Column:
        """Return the 64-bit hashes of a text's distinct shingles, sorted as unsigned integers."""

        def shingles(texts: pa.Array) -> pa.Array:
            hashes, offsets = self._sets(texts)
            return list_array(hashes.view(np.int64), offsets)

        return chunked_udf(shingles, "array<bigint>")(text_col)

    def overlap(self, left_col: str, right_col: str) -> Column:
        """Return the exact `intersection` and `union` sizes of two texts' shingle sets, comparing words, not hashes."""

        def overlap(left: pa.Array, right: pa.Array) -> pa.Array:
            exact_set = lru_cache(4)(self._exact_set)
            sizes = []
            for pair in zip(
                *(texts.cast(pa.large_binary()).to_pylist() for texts in (left, right)),
                strict=True,
            ):
                left_set, right_set = map(exact_set, pair)
                sizes.append(
                    (len(left_set & right_set), len(left_set) + len(right_set))
                )
            intersection, total = np.array(sizes).T
            return struct_array(intersection=intersection, union=total - intersection)

        return chunked_udf(overlap, "intersection bigint, union bigint")(
            left_col, right_col
        )

    @cached_property
    def _band_tops(self) -> np.ndarray:
        """Maximum set size per band. Wider bands need more segments; narrower ones replicate more sets to two bands."""
        upper_bounds = [4]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                max(upper_bounds[-1] * 3 // 2, upper_bounds[-1] * 100 // self.percent)
            )
        return np.array(upper_bounds)

    def _exact_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.width, len(words)))),
                strict=False,
            )
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        word_counts = np.diff(words.offsets)
        # Zero-pad each text so that one with fewer than `width` words still yields a single shingle.
        padded = np.insert(
            words.hashes, np.repeat(words.offsets[1:], self.width - 1), 0
        )
        hashes = np.zeros(max(len(padded) - self.width + 1, 0), np.uint64)
        for shift in range(self.width):
            hashes = mix64(hashes + padded[shift : shift + len(hashes)])
        sizes = np.maximum(word_counts - self.width + 1, word_counts > 0)
        offsets = sizes_to_offsets(sizes)
        starts = np.repeat(
            sizes_to_offsets(word_counts + self.width - 1)[:-1], sizes
        ) + places(offsets)
        distinct_hashes, _, offsets = distinct_per_group(hashes[starts], offsets)
        return distinct_hashes, offsets

    def _divide(
        self, shingles: np.ndarray, offsets: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Partition each set into segments and return the segment keys, their offsets, and each shingle's key index.

        Using 25% more segments than the pigeonhole principle requires allows the frequent ones to be skipped.
        """
        num_segments = self.slack(self._band_tops[bands]) * 5 // 4 + 2
        key_offsets = sizes_to_offsets(num_segments)
        set_ids = owners(offsets)
        key_idx = (
            key_offsets[set_ids]
            + (shingles >> np.uint64(1)).view(np.int64) % num_segments[set_ids]
        )
        keys = mix64(
            (np.repeat(bands, num_segments) << 40 | places(key_offsets)).view(np.uint64)
            + GOLDEN_RATIO_64
        )
        np.add.at(keys, key_idx, shingles)
        return keys, key_offsets, key_idx
