"""Exact token counting that skips the tokenizer for most of the text.

A text's token count is the sum of its pre-tokens' counts, and a few thousand pre-tokens make up most of any corpus.
Their counts are broadcast in a compact hash table. Table misses fall back to a cache in the Python worker, and only
cache misses reach the tokenizer. All work is map-side, so no pre-tokens are shuffled.
"""

import os
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, length, lit, pmod, substring

from hopweave.llm.batches import (
    chunked_udf,
    chunks,
    group_sums,
    struct_array,
    to_utf8_buffers,
)
from hopweave.llm.columns import with_struct_fields
from hopweave.llm.pre_tokens import KEY_BYTES, MISSING, LengthTable, PreTokens
from hopweave.plans.shipping import ship_package

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Longer pre-tokens hardly ever recur, so they are encoded each time rather than cached.
_MAX_CACHE_KEY_BYTES = 64
# Tokenizers may treat the start of a text specially, so non-initial pre-tokens are encoded with this prefix.
_DUMMY_PREFIX = b"a"
# Maps the markers used by byte-level and SentencePiece vocabularies back to spaces and line feeds.
_WHITESPACE_MARKERS = str.maketrans({"Ġ": " ", "Ċ": "\n", "▁": " "})
# Covers every kind of pre-token boundary; used to validate a tokenizer.
_PROBE_TEXT = " It's  one,\n\n two;three: 4.5 é  five?! Six...\r\nend. "


class Tokenizer(NamedTuple):
    """The `content` of a tokenizer file whose `suffix` is '.json' (Hugging Face) or '.model' (SentencePiece)."""

    suffix: str
    content: bytes

    def open(self) -> tuple[Callable[[str], int], Callable[[], list[str]]]:
        """Return two functions: one counts a text's tokens without adding special tokens, one lists the vocabulary."""
        if self.suffix == ".model":
            sp_model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda text: len(
                sp_model.encode(text)
            ), lambda: sp_model.id_to_piece(list(range(len(sp_model))))
        if self.suffix != ".json":
            raise ValueError(
                f"a tokenizer file must end in .json or .model, not {self.suffix!r}"
            )
        hf_model = tokenizers.Tokenizer.from_buffer(self.content)
        hf_model.no_truncation()
        hf_model.no_padding()
        return lambda text: len(
            hf_model.encode(text, add_special_tokens=False)
        ), lambda: list(hf_model.get_vocab())


class TokenCounter:
    """A tokenizer with a lookup table and an LRU cache. Each worker loads it once and reuses the cache across tasks."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        length_table: LengthTable | None = None,
        cache_size: int = 0,
    ):
        self.tokenizer = tokenizer
        self.cache_size = cache_size
        self.frequent = length_table or LengthTable.of(
            pa.array([], pa.binary()), np.zeros(0)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        pre_tokens = PreTokens.of(texts)
        values = pre_tokens.values()
        is_first = pre_tokens.opens_text()
        token_counts = self.frequent.look_up(pre_tokens)
        is_miss = (token_counts == MISSING) & ~is_first
        token_counts[is_miss] = [
            (
                self.cached(value)
                if len(value) <= _MAX_CACHE_KEY_BYTES
                else self.inside_text(value)
            )
            for value in values.filter(is_miss).to_pylist()
        ]
        token_counts[is_first] = [
            self.alone(value) for value in values.filter(is_first).to_pylist()
        ]
        return group_sums(token_counts, pre_tokens.offsets)

    def alone(self, text: bytes) -> int:
        return self._encoded_length(text.decode(errors="replace"))

    def inside_text(self, pre_token: bytes) -> int:
        return self.alone(_DUMMY_PREFIX + pre_token) - self._lead_in_tokens

    @cached_property
    def cached(self) -> Callable[[bytes], int]:
        return lru_cache(self.cache_size)(self.inside_text)

    @cached_property
    def _encoded_length(self) -> Callable[[str], int]:
        return self.tokenizer.open()[0]

    @cached_property
    def _lead_in_tokens(self) -> int:
        return self.alone(_DUMMY_PREFIX)


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load and validate a tokenizer file, by default `DEFAULT_TOKENIZER` in the TOKENIZER_DIR directory.

    A tokenizer whose tokens can span words or include a word's trailing punctuation is rejected, since its tokens
    can't be counted per pre-token. Only the Spark driver needs the file.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer = Tokenizer(file.suffix, file.read_bytes())
    count_tokens, get_vocab = tokenizer.open()
    decoded_vocab = (token.translate(_WHITESPACE_MARKERS) for token in get_vocab())
    vocab_pre_tokens = PreTokens.of(
        pa.array(filter(str.isascii, decoded_vocab), pa.string())
    )
    counts_match = TokenCounter(tokenizer).count(pa.array([_PROBE_TEXT]))[
        0
    ] == count_tokens(_PROBE_TEXT)
    if np.diff(vocab_pre_tokens.offsets).max(initial=0) > 1 or not counts_match:
        raise ValueError(f"the tokens of {file.name} don't keep to word boundaries")
    return tokenizer


def fit_length_table(
    docs: DataFrame,
    tokenizer: Tokenizer,
    entries: int = 100_000,
    num_passages: int = 10_000,
    passage_chars: int = 2_000,
    text_col: str = "text",
) -> LengthTable:
    """Build a token count lookup table for up to `entries` of the most frequent short pre-tokens.

    Frequencies come from about `num_passages` random passages. The table affects only the speed of
    `with_token_counts`, never its results, so one table works for any corpus. Each task counts its own passages and
    the partial counts are merged on the driver without a shuffle; together they are no larger than the sample. The
    table is empty if there is no text.
    """

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (texts,) in chunks(batch.column(0)):
                pre_tokens = PreTokens.of(texts)
                eligible = (
                    np.diff(pre_tokens.bounds) <= KEY_BYTES
                ) & ~pre_tokens.opens_text()
                yield pa.RecordBatch.from_struct_array(
                    pre_tokens.values()
                    .filter(eligible)
                    .cast(pa.binary())
                    .value_counts()
                )

    ship_package(docs.sparkSession)
    start = (
        pmod(F.hash(text_col), greatest(length(text_col) - passage_chars + 1, lit(1)))
        + 1
    )
    sample = docs.sample(num_passages / max(docs.count(), num_passages, 1), seed=0)
    counts = sample.select(substring(text_col, start, passage_chars)).mapInArrow(
        count_values, "values binary, counts bigint"
    )
    totals = (
        counts.toArrow()
        .group_by("values", use_threads=False)
        .aggregate([("counts", "sum")])
    )
    most_frequent = totals.sort_by([("counts_sum", "descending")])["values"][
        :entries
    ].combine_chunks()
    count_tokens = TokenCounter(tokenizer).inside_text
    return LengthTable.of(
        most_frequent,
        np.array([count_tokens(value) for value in most_frequent.to_pylist()]),
    )


def with_token_counts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    length_table: LengthTable,
    cache_size: int = 250_000,
    text_col: str = "text",
) -> DataFrame:
    """Add `n_bytes`, the UTF-8 size of the text, and `n_tokens`, the tokenizer's token count for the whole text.

    No special tokens are added, and nothing is truncated or padded; special token strings inside a text get the
    tokenizer's default handling. Both counts are 0 for null and empty texts, malformed UTF-8 is decoded as the
    replacement character, and texts may have any length. Rows are counted independently, including duplicates, and
    empty input gives empty output. Each worker keeps an LRU cache of `cache_size` table misses, about 150 bytes each.
    """
    counter_bc = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(tokenizer, length_table, cache_size)
    )

    def count_tokens(texts: pa.Array) -> pa.Array:
        return struct_array(
            n_bytes=np.diff(to_utf8_buffers(texts)[1]),
            n_tokens=counter_bc.value.count(texts),
        )

    return with_struct_fields(
        docs, chunked_udf(count_tokens, "n_bytes bigint, n_tokens bigint")(text_col)
    )
