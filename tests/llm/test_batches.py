import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hopweave.llm import blocks
from hopweave.llm.automata import pack_transitions, suffix_automaton
from hopweave.llm.batches import chunks, split_words

TEXTS = st.lists(
    st.none() | st.text("aAbÉé \t\n\x0b\x00\xa0😀", max_size=40), min_size=1, max_size=6
)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    expected = [(text or "").encode().lower().split() for text in texts]
    words = split_words(pa.array(["skipped", *texts], pa.string()).slice(1))
    all_words = [word for doc_words in expected for word in doc_words]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    assert words.byte_lengths.tolist() == list(map(len, all_words))
    assert (
        len(set(zip(all_words, words.hashes.tolist(), strict=True)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


@no_deadline
@given(TEXTS)
def test_chunks_cover_all_rows_in_order(texts):
    batches = list(
        chunks(pa.array(texts, pa.string()), pa.array(range(len(texts))), size=16)
    )
    assert [text for chunk, _ in batches for text in chunk.to_pylist()] == texts
    assert [row_id for _, chunk in batches for row_id in chunk.to_pylist()] == list(
        range(len(texts))
    )


@no_deadline
@given(st.lists(st.lists(st.integers(0, 2**63 - 1), max_size=20), max_size=4))
def test_blocks_round_trip(columns):
    packed = blocks.pack(*[np.array(column, np.int64) for column in columns])
    assert [column.tolist() for column in blocks.unpack(packed)] == columns


@no_deadline
@given(
    st.lists(st.integers(1, 3), max_size=30), st.lists(st.integers(0, 3), max_size=5)
)
def test_suffix_automaton_matches_iff_query_is_substring(reference, query):
    transitions, _ = pack_transitions(suffix_automaton(reference), 4)
    state, matched = np.zeros(1, np.int64), True
    for symbol in query:
        if matched:
            (matched,), state = transitions.step(state, np.array([symbol]))
    assert matched == (bytes(query) in bytes(reference))
