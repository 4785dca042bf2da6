"""Pre-tokenization into segments that no token crosses, and a compact hash table of token counts per pre-token."""

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hopweave.llm.batches import LOW_BYTE_MASKS, mix64, to_utf8_buffers

# A pre-token of up to this many bytes fits, with its size, into two 64-bit words.
KEY_BYTES = 15
MISSING = -1

# Text is split between two bytes if the first's split-after flags and the second's split-before flags share a bit.
_AT_BLANK, _AT_PUNCTUATION = 1, 2
_SPLIT_AFTER_FLAGS = bytes(
    _AT_BLANK * (byte > 32) | _AT_PUNCTUATION * (chr(byte) in string.ascii_letters)
    for byte in range(256)
)
_SPLIT_BEFORE_FLAGS = bytes(
    _AT_BLANK * (chr(byte) in " \n") | _AT_PUNCTUATION * (chr(byte) in ".,;:!?")
    for byte in range(256)
)
# Non-ASCII whitespace, plus the SentencePiece space marker.
_UNICODE_WHITESPACE = re.compile(
    "|".join([*filter(str.isspace, map(chr, range(0x80, 0x3001))), "▁"]).encode()
)


class PreTokens(NamedTuple):
    """Pre-token i is `data[bounds[i]:bounds[i + 1]]`, and text j spans pre-tokens `offsets[j]:offsets[j + 1]`."""

    data: bytes
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "PreTokens":
        """Split before a space or line feed that ends a word, and before sentence punctuation after an ASCII letter."""
        utf8_bytes, text_bounds = to_utf8_buffers(texts)
        data = utf8_bytes.tobytes()
        after_flags, before_flags = (
            np.frombuffer(data.translate(table), np.uint8)
            for table in (_SPLIT_AFTER_FLAGS, _SPLIT_BEFORE_FLAGS)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = after_flags[:-1] & before_flags[1:]
        is_boundary[[match.end() for match in _UNICODE_WHITESPACE.finditer(data)]] = (
            False
        )
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        return cls(data, bounds, np.searchsorted(bounds, text_bounds))

    def values(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def opens_text(self) -> np.ndarray:
        """Return a boolean mask marking the first pre-token of each text."""
        is_first = np.zeros(len(self.bounds), bool)
        is_first[self.offsets] = True
        return is_first[:-1]

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Pack each pre-token's first `KEY_BYTES` bytes and its size into two 64-bit words; the second is never 0."""
        starts = self.bounds[:-1]
        sizes = np.minimum(np.diff(self.bounds), KEY_BYTES + 1)
        words = np.ndarray(
            len(self.data) + 8, "<u8", self.data + bytes(16), strides=(1,)
        )
        low = words[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        high = words[starts + 8] & LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
        return low, high | sizes.astype(np.uint64) << np.uint64(56)


class LengthTable(NamedTuple):
    """A linear-probing hash table that maps short pre-tokens to token counts, using 17 bytes per slot.

    Slots store the pre-token's raw bytes rather than a digest, so lookups have no false positives.
    """

    low: np.ndarray
    high: np.ndarray
    tokens: np.ndarray
    homes: int

    @classmethod
    def of(cls, pre_tokens: pa.Array, token_counts: np.ndarray) -> "LengthTable":
        """Build a table from distinct pre-tokens of 1 to `KEY_BYTES` bytes, with a load factor of one third."""
        data, bounds = to_utf8_buffers(pre_tokens)
        keys = PreTokens(data.tobytes(), bounds, bounds[:0]).keys()
        num_buckets = 3 * len(pre_tokens) + 1
        initial_slots = _hash_slot(*keys, num_buckets)
        order = np.argsort(initial_slots)
        ranks = np.arange(len(initial_slots))
        slots = np.maximum.accumulate(initial_slots[order] - ranks) + ranks
        size = max(num_buckets, slots.max(initial=0) + 2)
        table = cls(
            np.zeros(size, np.uint64),
            np.zeros(size, np.uint64),
            np.zeros(size, np.uint8),
            num_buckets,
        )
        for target, source in zip(
            (table.low, table.high, table.tokens), (*keys, token_counts), strict=True
        ):
            target[slots] = source[order]
        return table

    def look_up(self, pre_tokens: PreTokens) -> np.ndarray:
        """Return the token count of each pre-token, or `MISSING` if it is not in the table."""
        low, high = pre_tokens.keys()
        token_counts = np.full(len(low), MISSING)
        pending = np.arange(len(low))
        slots = _hash_slot(low, high, self.homes)
        while len(pending):
            stored_high = self.high[slots]
            hit = (stored_high == high) & (self.low[slots] == low)
            token_counts[pending[hit]] = self.tokens[slots[hit]]
            collisions = np.flatnonzero(~hit & (stored_high != 0))
            pending = pending[collisions]
            low = low[collisions]
            high = high[collisions]
            slots = slots[collisions] + 1
        return token_counts


def _hash_slot(low: np.ndarray, high: np.ndarray, num_buckets: int) -> np.ndarray:
    return (mix64(low + mix64(high)) % np.uint64(num_buckets)).view(np.int64)
