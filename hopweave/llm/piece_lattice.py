"""A SentencePiece vocabulary and the segmentation lattice for a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from hopweave.llm.automata import Transitions, pack_transitions
from hopweave.llm.batches import (
    GOLDEN_RATIO_64,
    list_array,
    mix64,
    sizes_to_offsets,
    owners,
    to_utf8_buffers,
)

# SentencePiece's marker for a space inside a piece, and its surface form for the unknown piece in decoded text.
_SPACE_MARK, _UNKNOWN_SURFACE = "▁", " ⁇ "


class PieceVocabulary(NamedTuple):
    """The pieces of a model as bytes, with a trie over them. Its size is fixed by the model file."""

    surfaces: pa.Array
    log_weights: np.ndarray
    byte_pieces: np.ndarray
    trie: Transitions
    piece_at: np.ndarray
    adjacent: np.ndarray
    adds_space: bool

    @classmethod
    def load(cls, model_path: str) -> "PieceVocabulary":
        """Load a unigram or BPE model file. It must have byte fallback, so that any text can be encoded."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_pieces)):
            raise ValueError(f"{model_path} has no byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_pieces = [
            piece
            for piece in range(len(model))
            if not any(check(piece) for check in special_checks)
        ]
        surfaces = [b""] * len(model)
        surfaces[model.unk_id()] = _UNKNOWN_SURFACE.encode()
        for byte, piece in enumerate(byte_pieces):
            surfaces[piece] = bytes([byte])

        edges = [{}]
        terminal_states = []
        adjacent = np.zeros((256, 256), bool)
        for piece in normal_pieces:
            surface = surfaces[piece] = (
                model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            )
            state = 0
            for byte in surface:
                state = edges[state].setdefault(byte, len(edges))
                if state == len(edges):
                    edges.append({})
            terminal_states.append(state)
            adjacent[list(surface[:-1]), list(surface[1:])] = True
        trie, state_ids = pack_transitions(edges, 256)
        piece_at = np.full(len(trie.slots), -1, np.int32)
        piece_at[state_ids[terminal_states]] = normal_pieces

        scores = _log_weights(
            np.array([model.get_score(piece) for piece in normal_pieces])
        )
        log_weights = np.full(len(model), scores.min())
        log_weights[normal_pieces] = scores
        adds_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
        surfaces = pa.array(surfaces, pa.large_binary())
        return cls(
            surfaces,
            log_weights,
            np.array(byte_pieces, np.int32),
            trie,
            piece_at,
            adjacent,
            adds_space,
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each list of piece ids to bytes, or to null if it is null or has a null or out-of-vocabulary id."""
        ids = sequences.flatten()
        in_vocabulary = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self.surfaces))
        )
        sizes = sequences.value_lengths().fill_null(0).to_numpy()
        parts = list_array(
            self.surfaces.take(pc.if_else(in_vocabulary, ids, None)),
            sizes_to_offsets(sizes),
        )
        text_bytes = pc.if_else(
            sequences.is_valid(),
            pc.binary_join(parts, pa.scalar(b"", pa.large_binary())),
            None,
        )
        if not self.adds_space:
            return text_bytes
        return pc.if_else(
            pc.starts_with(text_bytes, " "),
            pc.binary_replace_slice(text_bytes, 0, 1, b""),
            text_bytes,
        )


def _log_weights(scores: np.ndarray) -> np.ndarray:
    """Return log probabilities: unigram scores are used as is, and BPE merge ranks are converted using Zipf's law."""
    if np.any(scores != np.round(scores)):
        return scores
    zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    return np.log(zipf_weights / zipf_weights.sum())


class Lattice:
    """All segmentations of a batch of texts, with the conditional probability of each next piece.

    Texts are split into units (roughly words) wherever no piece could span two adjacent bytes. What can follow a
    position depends only on the rest of its unit, so there is one node per distinct unit suffix, shared by all texts.
    Node 0 is the empty suffix. The edges of node n are `first_edge[n]:first_edge[n + 1]`.
    """

    def __init__(self, vocabulary: PieceVocabulary, texts: pa.Array, alpha: float):
        data, self.offsets = to_utf8_buffers(texts)
        if vocabulary.adds_space:
            non_empty = np.diff(self.offsets) > 0
            data = np.insert(data, self.offsets[:-1][non_empty], 32)
            self.offsets = self.offsets + sizes_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.adjacent.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[self.offsets] = True
        unit_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(unit_offsets), pa.py_buffer(data)]
        units = pa.Array.from_buffers(
            pa.large_binary(), len(unit_offsets) - 1, buffers
        ).dictionary_encode()

        heads, tails, level_offsets, unit_nodes = _build_suffix_nodes(
            *to_utf8_buffers(units.dictionary)
        )
        self._unit_starts = unit_offsets[:-1]
        self._unit_nodes = unit_nodes[units.indices.to_numpy()]
        self._unit_texts = owners(np.searchsorted(unit_offsets, self.offsets))
        self.source, self.target, self.piece, self.length = _build_edges(
            vocabulary, heads, tails
        )
        self.first_edge = sizes_to_offsets(
            np.bincount(self.source, minlength=len(heads))
        )
        self.log_chance = self._normalise(
            alpha * vocabulary.log_weights[self.piece], level_offsets
        )
        self._chance = np.exp(self.log_chance)
        self._chance[self.first_edge[2:] - 1] = np.inf

    def _normalise(
        self, log_weights: np.ndarray, level_offsets: list[int]
    ) -> np.ndarray:
        """Run the backward pass, shortest suffixes first, weighting each edge by the total mass of its completions."""
        log_mass = np.zeros(len(self.first_edge) - 1)
        for start, end in zip(level_offsets[:-1], level_offsets[1:], strict=True):
            edges = slice(self.first_edge[start], self.first_edge[end])
            edge_log_mass = log_weights[edges] + log_mass[self.target[edges]]
            log_mass[start:end] = np.logaddexp.reduceat(
                edge_log_mass, self.first_edge[start:end] - edges.start
            )
        return log_weights + log_mass[self.target] - log_mass[self.source]

    def complete(
        self, prefixes: list[np.ndarray | None], seeds: np.ndarray
    ) -> list[np.ndarray | None]:
        """Randomly extend each text's edge prefix to a full path. Draws depend only on its seed and byte positions."""
        resume_offsets = self.offsets[1:].copy()
        nodes = np.zeros(len(prefixes), np.int64)
        for text_idx, prefix in enumerate(prefixes):
            if prefix is not None:
                resume_offsets[text_idx] = (
                    self.offsets[text_idx] + self.length[prefix].sum()
                )
                nodes[text_idx] = self.target[prefix[-1]] if len(prefix) else 0
        after_prefix = self._unit_starts >= resume_offsets[self._unit_texts]
        stream_seeds = seeds - self.offsets[:-1].astype(np.uint64) * GOLDEN_RATIO_64
        positions = np.concatenate([resume_offsets, self._unit_starts[after_prefix]])
        nodes = np.concatenate([nodes, self._unit_nodes[after_prefix]])
        stream_seeds = np.concatenate(
            [stream_seeds, stream_seeds[self._unit_texts[after_prefix]]]
        )

        sampled_edges = np.full(self.offsets[-1], -1, np.int32)
        while len(active := np.flatnonzero(nodes > 0)):
            positions = positions[active]
            stream_seeds = stream_seeds[active]
            draws = (
                mix64(stream_seeds + positions.view(np.uint64) * GOLDEN_RATIO_64)
                >> np.uint64(11)
            ) * 2.0**-53
            edges = sampled_edges[positions] = self._draw_edges(nodes[active], draws)
            positions = positions + self.length[edges]
            nodes = self.target[edges]
        starts = np.flatnonzero(sampled_edges >= 0)
        completions = np.split(
            sampled_edges[starts], np.searchsorted(starts, self.offsets[1:-1])
        )
        return [
            None if prefix is None else np.concatenate([prefix, completion])
            for prefix, completion in zip(prefixes, completions, strict=True)
        ]

    def _draw_edges(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        edges = self.first_edge[nodes]
        draws -= self._chance[edges]
        pending = np.flatnonzero(draws >= 0)
        while len(pending):
            edges[pending] += 1
            draws[pending] -= self._chance[edges[pending]]
            pending = pending[draws[pending] >= 0]
        return edges


def _build_suffix_nodes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[int], np.ndarray]:
    """Assign node ids to the distinct suffixes in order of length.

    Returns each suffix's first byte, the node of its remainder, the first node id of each length, and each unit's node.
    """
    lengths = np.diff(offsets)
    unit_nodes = np.zeros(len(offsets) - 1, np.int64)
    nodes_by_level = [np.zeros(1, np.int64)]
    level_offsets = [1]
    units = np.arange(len(lengths))
    while len(units := units[lengths[units] >= len(level_offsets)]):
        suffixes = (
            unit_nodes[units] << 8 | data[offsets[units + 1] - len(level_offsets)]
        )
        distinct, inverse = np.unique(suffixes, return_inverse=True)
        unit_nodes[units] = level_offsets[-1] + inverse
        nodes_by_level.append(distinct)
        level_offsets.append(level_offsets[-1] + len(distinct))
    nodes = np.concatenate(nodes_by_level)
    return nodes & 255, nodes >> 8, level_offsets, unit_nodes


def _build_edges(
    vocabulary: PieceVocabulary, heads: np.ndarray, tails: np.ndarray
) -> list[np.ndarray]:
    """Return the source, target, piece and byte length of all edges, sorted by source and then by descending length."""
    character_bytes = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], heads, side="right")
    needs_fallback = np.arange(len(heads)) > 0
    sources = targets = np.flatnonzero(needs_fallback)
    states = np.zeros_like(sources)
    edges_by_length = []
    length = 0
    while len(sources):
        length += 1
        matched, states = vocabulary.trie.step(states, heads[targets])
        active = np.flatnonzero(matched & (targets > 0))
        sources = sources[active]
        targets = tails[targets[active]]
        states = states[active]
        pieces = vocabulary.piece_at[states]
        terminal = np.flatnonzero(pieces >= 0)
        edges_by_length.append(
            (
                sources[terminal],
                targets[terminal],
                pieces[terminal],
                np.full(len(terminal), length, np.int16),
            )
        )
        needs_fallback[sources[terminal]] &= (
            character_bytes[sources[terminal]] != length
        )
    sources = np.flatnonzero(needs_fallback)
    fallback = (
        sources,
        tails[sources],
        vocabulary.byte_pieces[heads[sources]],
        np.ones(len(sources), np.int16),
    )
    columns = [
        np.concatenate(column)
        for column in zip(*reversed(edges_by_length), fallback, strict=True)
    ]
    order = np.argsort(columns[0], kind="stable")
    return [column[order] for column in columns]
