"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text, using a suffix automaton
that takes one step per character. Each phrase costs the bits needed to encode a pointer into the reference, which
keeps costs comparable across references of different sizes. The language with the lowest total cost is predicted.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    greatest,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from hopweave.llm.automata import Transitions, pack_transitions, suffix_automaton
from hopweave.llm.batches import (
    chunked_udf,
    decoded,
    group_sums,
    sizes_to_offsets,
    places,
    struct_array,
)
from hopweave.llm.columns import unused_column_name, with_struct_fields

UNDETERMINED = "und"

# Texts are split into windows for vectorized parsing. Each window starts in the end state of the previous one.
_WINDOW_CHARS = 512
# Number of preceding characters used to estimate a window's start state. Neither size affects the results.
_CONTEXT_CHARS = 64
# Penalty for encoding a character that is missing from a language's reference text.
_UNKNOWN_CHARACTER_BITS = 16
# Pointer costs overestimate the information in a phrase, so it takes a lead of this many bits to double the odds.
_BITS_PER_DOUBLING = 3
_SPACE = ord(" ")
_LETTER = regex.compile(r"\p{L}")
_MARK = regex.compile(r"\p{M}")


class LanguageProfile(NamedTuple):
    """Suffix automaton for one language. `alphabet[i]` maps to symbol i + 1, and unknown characters map to 0."""

    language: str
    alphabet: np.ndarray
    transitions: Transitions
    dead_state: int
    phrase_bits: float


def fit_languages(
    labelled_docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    passages_per_language: int = 384,
    passage_chars: int = 512,
    max_passages: int = 24_576,
) -> list[LanguageProfile]:
    """Build a profile per language from a bounded sample of the labelled rows.

    Up to `passages_per_language` distinct texts are sampled by hash for each language. Each contributes one passage
    of up to `passage_chars` characters, starting at a hash-derived offset. Duplicates count once, and the sample is
    independent of row order and partitioning. Rows with a null label or no letters are not sampled. A passage adds up
    to about 25 KB to a profile, so each language is also capped at an equal share of `max_passages` (at least one).
    """
    valid_df = labelled_docs.select(
        col(label).cast("string").alias("language"), col(text).alias("text")
    ).where(col("language").isNotNull() & col("text").rlike(r"\p{L}"))
    text_hash = xxhash64("text")
    start = (
        pmod(text_hash, greatest(length("text") - passage_chars + 1, lit(1))).cast(
            "int"
        )
        + 1
    )
    passage = struct(
        text_hash.alias("draw"), substring("text", start, passage_chars).alias("text")
    )
    num_languages = labelled_docs.select(label).dropna().distinct().count()
    num_buckets = max(
        min(passages_per_language, max_passages // max(num_languages, 1)), 1
    )
    sample_df = valid_df.groupBy("language", pmod(F.hash("text"), num_buckets)).agg(
        F.min(passage).alias("one")
    )
    references_df = sample_df.groupBy("language").agg(
        array_join(sort_array(collect_list("one"))["text"], " ")
    )
    return [
        build_profile(language, reference_text)
        for language, reference_text in sorted(references_df.collect())
    ]


def build_profile(language: str, reference_text: str) -> LanguageProfile:
    """Build the profile for one language from its reference text."""
    alphabet, symbols = np.unique(
        _normalize_code_points([reference_text])[0], return_inverse=True
    )
    edges = [*suffix_automaton((symbols + 1).tolist()), {}]
    transitions, state_ids = pack_transitions(edges, len(alphabet) + 1)
    return LanguageProfile(
        language,
        alphabet,
        transitions,
        int(state_ids[-1]),
        float(np.log2(len(symbols) + 2)),
    )


def identify_language(
    docs: DataFrame, profiles: list[LanguageProfile], text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, and the cross-entropy `bits_per_char` against that language.

    The full text is parsed case-insensitively, with each run of non-letters collapsed to one space. The score is the
    predicted language's normalized odds times the fraction of characters found in its alphabet, so unknown scripts
    score low. Ties are broken by language name. If the text is null or has no letters, or `profiles` is empty, the
    result is `und` with score 0 and null cross-entropy. Identical texts get identical results. No shuffle is needed.
    """
    return with_struct_fields(docs, _predict_language(docs, profiles, text))


def filter_by_language_score(
    docs: DataFrame,
    profiles: list[LanguageProfile],
    min_score: float = 0.65,
    text: str = "text",
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least `min_score`. Columns are unchanged."""
    temp_col = unused_column_name(docs, "language")
    scored_df = with_struct_fields(
        docs, struct(_predict_language(docs, profiles, text).alias(temp_col))
    )
    return scored_df.where(
        (col(temp_col)["lang_pred"] != UNDETERMINED)
        & (col(temp_col)["score"] >= min_score)
    ).drop(temp_col)


def _predict_language(docs: DataFrame, profiles: list[LanguageProfile], text: str):
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(
        sorted(profiles, key=lambda p: p.language)
    )

    def cross_parse(texts: pa.Array) -> pa.Array:
        return _identify_batch(decoded(texts), broadcast_profiles.value)

    return chunked_udf(
        cross_parse, "lang_pred string, score double, bits_per_char double"
    )(text)


def _identify_batch(texts: list[str], profiles: list[LanguageProfile]) -> pa.Array:
    characters, offsets, has_letter = _normalize_code_points(texts)
    lengths = np.maximum(np.diff(offsets), 1)
    languages = np.array(
        [profile.language for profile in profiles] or [UNDETERMINED], object
    )
    bits, unknown_counts = np.zeros((2, len(languages), len(texts)))
    windows = Windows.cut(characters, offsets)
    for i, profile in enumerate(profiles):
        phrase_counts, unknown_counts[i] = windows.parse(profile)
        bits[i] = (
            phrase_counts * profile.phrase_bits
            + unknown_counts[i] * _UNKNOWN_CHARACTER_BITS
        )
    best_idx = bits.argmin(axis=0)
    min_bits = bits.min(axis=0)
    known_fraction = 1 - unknown_counts[best_idx, np.arange(len(texts))] / lengths
    scores = known_fraction / np.exp2((min_bits - bits) / _BITS_PER_DOUBLING).sum(
        axis=0
    )
    has_prediction = has_letter & bool(profiles)
    return struct_array(
        lang_pred=pa.array(
            np.where(has_prediction, languages[best_idx], UNDETERMINED), pa.string()
        ),
        score=np.where(has_prediction, scores, 0.0),
        bits_per_char=pa.array(min_bits / lengths, mask=~has_prediction),
    )


def _normalize_code_points(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return lowercase code points with one space after each word, text offsets, and a mask of texts with letters."""
    codes = np.frombuffer(
        "".join(f"{text} " for text in texts).encode("utf-32-le"), np.int32
    )
    offsets = sizes_to_offsets(np.array([len(text) + 1 for text in texts]))
    code_counts = np.bincount(codes)
    char_map = np.full(len(code_counts), _SPACE, np.int32)
    is_letter = np.zeros(len(code_counts), bool)
    for code in np.flatnonzero(code_counts).tolist():
        is_letter[code] = bool(_LETTER.match(chr(code)))
        if is_letter[code] or _MARK.match(chr(code)):
            char_map[code] = ord(chr(code).lower()[0])
    characters = char_map.take(codes)
    in_word = characters != _SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    has_letter = np.logical_or.reduceat(is_letter.take(codes), offsets[:-1])
    return (
        characters[keep_mask],
        sizes_to_offsets(group_sums(keep_mask, offsets)),
        has_letter,
    )


class Windows(NamedTuple):
    """Zero-padded text windows stored as matrix columns, so each step processes one character of every window."""

    characters: np.ndarray
    offsets: np.ndarray
    padding: np.ndarray

    @classmethod
    def cut(cls, characters: np.ndarray, offsets: np.ndarray) -> "Windows":
        lengths = np.diff(offsets)
        num_windows = -(-lengths // _WINDOW_CHARS)
        window_offsets = sizes_to_offsets(num_windows)
        remaining_chars = np.repeat(lengths, num_windows) - _WINDOW_CHARS * places(
            window_offsets
        )
        matrix = np.zeros((len(remaining_chars), _WINDOW_CHARS), np.int32)
        matrix[np.arange(_WINDOW_CHARS) < remaining_chars[:, None]] = characters
        return cls(
            np.ascontiguousarray(matrix.T, np.int64),
            window_offsets,
            num_windows * _WINDOW_CHARS - lengths,
        )

    def parse(self, profile: LanguageProfile) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase count and unknown character count per text. Each unknown character is its own phrase."""
        all_symbols = np.arange(len(profile.alphabet) + 1)
        symbol_map = np.zeros(
            max(self.characters.max(initial=0), profile.alphabet.max(initial=0)) + 1,
            np.int64,
        )
        symbol_map[profile.alphabet] = all_symbols[1:]
        is_known, restart_states = profile.transitions.step(
            np.zeros_like(all_symbols), all_symbols
        )
        restart_states[~is_known] = profile.dead_state

        def run_automaton(
            rows: np.ndarray, states: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            match_counts, unknown_counts = np.zeros((2, len(states)), np.int16)
            for row in rows:
                symbols = symbol_map.take(row)
                has_transition, next_states = profile.transitions.step(states, symbols)
                states = np.where(
                    has_transition, next_states, restart_states.take(symbols)
                )
                match_counts += has_transition
                unknown_counts += symbols == 0
            return states, match_counts, unknown_counts

        # Greedy parses from different offsets converge quickly, so nearly all estimated start states are correct.
        has_previous = places(self.offsets) > 0
        estimates, _, _ = run_automaton(
            self.characters[-_CONTEXT_CHARS:],
            np.full(len(has_previous), profile.dead_state),
        )
        start_states = np.where(has_previous, np.roll(estimates, 1), profile.dead_state)
        end_states, match_counts, unknown_counts = run_automaton(
            self.characters, start_states
        )
        for i in np.flatnonzero(
            has_previous & (start_states != np.roll(end_states, 1))
        ).tolist():
            while (
                i < len(has_previous)
                and has_previous[i]
                and start_states[i] != end_states[i - 1]
            ):
                start_states[i], symbols = end_states[i - 1], symbol_map.take(
                    self.characters[:, i]
                )
                end_states[i], match_counts[i] = profile.transitions.run(
                    start_states[i], symbols, restart_states
                )
                i += 1
        phrase_counts = group_sums(_WINDOW_CHARS - match_counts, self.offsets)
        return (
            phrase_counts - self.padding,
            group_sums(unknown_counts, self.offsets) - self.padding,
        )
