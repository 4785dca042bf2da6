"""SentencePiece encoding by sampling segmentations without replacement, and decoding.

Adding Gumbel noise to the log probability of every segmentation and taking the top k is sampling without
replacement (Kool et al., 2019). The noise is drawn top-down, only for the sets of paths that an A* search of the
lattice visits (Maddison et al., 2014), so the cost is linear in text length despite exponentially many segmentations.
"""

import heapq
import itertools
import math
import os
import random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, lit, xxhash64

from hopweave.llm.batches import (
    chunked_udf,
    decoded,
    list_array,
    mix64,
    sizes_to_offsets,
    owners,
    struct_array,
)
from hopweave.llm.columns import unused_column_name, flatten_struct
from hopweave.llm.piece_lattice import Lattice, PieceVocabulary

_SAMPLES_SCHEMA = "array<struct<sample_no: int, piece_ids: array<int>, log_prob: double, log_inclusion: double, round_trip: boolean>>"
# A lattice and its paths use about a hundred times as much memory as their text.
_MAX_LATTICE_BYTES = 512 << 10


def load_vocabulary(model_path: str | None = None) -> PieceVocabulary:
    """Read a SentencePiece model; by default `piece_bpe_32k.model` in the folder that `TOKENIZER_DIR` names."""
    return PieceVocabulary.load(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def sample_segmentations(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Explode each row into `samples` distinct segmentations of its full text, or all of them if there are fewer.

    A segmentation's probability is proportional to the product of its pieces' probabilities to the power `alpha`.
    Adds `sample_no` (from 1, in the order drawn), `piece_ids`, `log_prob`, `round_trip` (the ids decode to the text)
    and `log_inclusion`, the log probability of being among the samples given the noise threshold. Weighting samples
    by `exp(log_prob - log_inclusion)` gives unbiased estimates over all segmentations.

    Text is encoded without normalisation, and the strings of control pieces are treated as ordinary text. The noise
    depends only on `seed` and the row's `key` (null is a valid key), so retries, repartitioning and duplicate rows
    give the same samples. Empty text has one segmentation, with no pieces. Null text produces one row, with nulls in
    the new columns. Empty input produces empty output. No shuffle is required.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def segment(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        return sample_batch(
            broadcast_vocabulary.value,
            texts,
            seeds.to_numpy().view(np.uint64),
            samples,
            alpha,
        )

    segmentations = chunked_udf(segment, _SAMPLES_SCHEMA, _MAX_LATTICE_BYTES)(
        text, xxhash64(lit(seed), key)
    )
    sample_col = unused_column_name(docs, "sample")
    return flatten_struct(
        docs.withColumn(sample_col, explode_outer(segmentations)), sample_col
    )


def decode_pieces(
    encoded: DataFrame,
    vocabulary: PieceVocabulary,
    piece_ids: str = "piece_ids",
    text: str = "text",
) -> DataFrame:
    """Decode `piece_ids` into the column `text`. Control pieces are dropped and malformed bytes become U+FFFD.

    A null list, or one that contains a null or out-of-vocabulary id, decodes to null.
    """
    broadcast_vocabulary = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(sequences: pa.Array) -> pa.Array:
        text_bytes = broadcast_vocabulary.value.decode(sequences)
        return pc.if_else(
            text_bytes.is_valid(), pa.array(decoded(text_bytes), pa.string()), None
        )

    return encoded.withColumn(text, chunked_udf(decode_batch, "string")(piece_ids))


def sample_batch(
    vocabulary: PieceVocabulary,
    texts: pa.Array,
    seeds: np.ndarray,
    samples: int,
    alpha: float,
) -> pa.Array:
    """Return a list of samples for each text. All searches advance in lockstep, so lattice traversal is vectorised."""
    lattice = Lattice(vocabulary, texts, alpha)
    searches = [_SegmentationSearch(lattice, seed) for seed in seeds.tolist()]
    prefixes = [
        np.zeros(0, np.int64) if is_valid else None
        for is_valid in texts.is_valid().to_pylist()
    ]
    for sample_idx in range(samples):
        if sample_idx:
            prefixes = [search.next_prefix() for search in searches]
        paths = lattice.complete(prefixes, mix64(mix64(seeds) + np.uint64(sample_idx)))
        for search, prefix, edges in zip(searches, prefixes, paths, strict=True):
            if edges is not None:
                search.accept(edges, len(prefix))

    results = [
        (sample_no, path, search)
        for search in searches
        for sample_no, path in enumerate(search.found, 1)
    ]
    offsets = sizes_to_offsets(np.array([len(search.found) for search in searches]))
    edges = [path.edges for _, path, _ in results]
    pieces = lattice.piece[np.concatenate([np.zeros(0, np.int64), *edges])]
    piece_ids = list_array(
        pieces, sizes_to_offsets(np.array([len(path) for path in edges], np.int64))
    )
    rows = struct_array(
        sample_no=pa.array([sample_no for sample_no, _, _ in results], pa.int32()),
        piece_ids=piece_ids,
        log_prob=pa.array([path.log_rest[0] for _, path, _ in results], pa.float64()),
        log_inclusion=pa.array(
            [search.log_inclusion(path) for _, path, search in results], pa.float64()
        ),
        round_trip=pc.equal(
            vocabulary.decode(piece_ids),
            texts.cast(pa.large_binary()).take(owners(offsets)),
        ),
    )
    return list_array(rows, offsets)


class _Path(NamedTuple):
    """A segmentation; `log_rest[i]` is the log probability of its edges from step i on."""

    edges: np.ndarray
    log_rest: np.ndarray


class _Branch(NamedTuple):
    """The set of segmentations that follow `path` up to `step` and then take the edge `turn`.

    If `turn` is None, the set covers all deviations from `path` at or after `step`.
    """

    log_mass: float
    path: _Path
    step: int
    turn: int | None


class _SegmentationSearch:
    """Best-first search for the segmentations of one text with the highest perturbed scores.

    A priority queue partitions the remaining segmentations into branches, each keyed by its exact maximum perturbed
    score. The best path after a deviating edge is an ordinary random completion, which the caller samples for many
    texts at once.
    """

    def __init__(self, lattice: Lattice, seed: int):
        self.found: list[_Path] = []
        self._lattice = lattice
        self._random = random.Random(seed)
        self._arrival = itertools.count()
        self._agenda: list[tuple[float, int, _Branch]] = []
        self._score = self._gumbel()

    def accept(self, edges: np.ndarray, prefix_length: int) -> None:
        """Record the completion of the last prefix and enqueue its alternatives with a lower score."""
        suffix_log_probs = np.zeros(len(edges) + 1)
        self._lattice.log_chance[edges[::-1]].cumsum(out=suffix_log_probs[1:])
        self.found.append(_Path(edges, suffix_log_probs[::-1]))
        for branch in self._departures(self.found[-1], prefix_length):
            self._push(self._below(self._score, branch), branch)

    def next_prefix(self) -> np.ndarray | None:
        """Return the edge prefix of the next best segmentation, or None if the search is exhausted."""
        while self._agenda:
            neg_score, _, (_, path, step, next_edge) = heapq.heappop(self._agenda)
            self._score = -neg_score
            if next_edge is not None:
                return np.append(path.edges[:step], next_edge)
            children = [*self._turns(path, step), *self._departures(path, step + 1)]
            best = max(children, key=lambda child: child.log_mass + self._gumbel())
            for child in children:
                self._push(
                    self._score if child is best else self._below(self._score, child),
                    child,
                )
        return None

    def log_inclusion(self, path: _Path) -> float:
        """Return the log probability that the path's perturbed score exceeds that of the best unsampled path."""
        if not self._agenda:
            return 0.0
        margin = path.log_rest[0] + self._agenda[0][0]
        return (
            margin
            if margin < -30
            else math.log(-math.expm1(-math.exp(min(margin, 30))))
        )

    def _turns(self, path: _Path, step: int) -> list[_Branch]:
        lattice = self._lattice
        path_edge = path.edges[step]
        node = lattice.source[path_edge]
        prefix_log_prob = path.log_rest[0] - path.log_rest[step]
        alternatives = (
            edge
            for edge in range(lattice.first_edge[node], lattice.first_edge[node + 1])
            if edge != path_edge
        )
        return [
            _Branch(prefix_log_prob + lattice.log_chance[edge], path, step, edge)
            for edge in alternatives
        ]

    @staticmethod
    def _departures(path: _Path, step: int) -> list[_Branch]:
        suffix_log_prob = path.log_rest[step]
        return (
            [
                _Branch(
                    path.log_rest[0]
                    - suffix_log_prob
                    + math.log(-math.expm1(suffix_log_prob)),
                    path,
                    step,
                    None,
                )
            ]
            if suffix_log_prob < 0
            else []
        )

    def _push(self, score: float, branch: _Branch) -> None:
        heapq.heappush(self._agenda, (-score, next(self._arrival), branch))

    def _gumbel(self) -> float:
        return -math.log(self._random.expovariate(1) or math.ulp(0))

    def _below(self, upper_bound: float, branch: _Branch) -> float:
        """Sample a branch's maximum perturbed score from a Gumbel distribution truncated at `upper_bound`."""
        untruncated = branch.log_mass + self._gumbel()
        return min(untruncated, upper_bound) - math.log1p(
            math.exp(-abs(untruncated - upper_bound))
        )
