import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from hopweave.llm.pre_tokens import MISSING, LengthTable, PreTokens
from hopweave.llm.queries import document_token_counts
from hopweave.llm.token_counts import (
    TokenCounter,
    fit_length_table,
    load_tokenizer,
    with_token_counts,
)
from tests.helpers import sorted_null_safe, plan, rows, values
from tests.llm.texts import extra_columns_preserved, generate_text, with_extra_columns

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
# Synthetic edge cases for pre-token boundaries: whitespace, contractions, punctuation, diacritics and special tokens.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0  　▁​﻿.,;:!?'\"-=<7̸́",
    *"a the Word 's 'LL é é Σ İ 하 中 \U0001f600 internationalisation".split(),
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> <s> </w>".split(),
]


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def plain_counter(name: str = TOKENIZER_FILES[0]):
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        )
        return lambda text: len(processor.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@cache
def two_tier_counter(name: str) -> TokenCounter:
    tokenizer = load_tokenizer(tokenizer_path(name))
    frequent_pre_tokens = [b" a", b" the", b".", b",", b"\n", b" "]
    lengths = np.array(
        [
            TokenCounter(tokenizer).inside_text(pre_token)
            for pre_token in frequent_pre_tokens
        ]
    )
    return TokenCounter(
        tokenizer, LengthTable.of(pa.array(frequent_pre_tokens), lengths), cache_size=8
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([" ", " ", *FRAGMENTS]) | st.text(max_size=2), max_size=25
        ).map("".join)
    )
)
def test_pre_token_counts_sum_to_full_text_count(name, corpus):
    counts = two_tier_counter(name).count(pa.array(corpus, pa.string()))
    assert counts.tolist() == [plain_counter(name)(text) for text in corpus]


def test_length_table_distinguishes_pre_tokens_by_length_and_suffix():
    stored = [b" " + b"a" * size for size in range(15)] + [
        f" {i}".encode() for i in range(200)
    ]
    table = LengthTable.of(pa.array(stored), np.arange(len(stored)))
    absent = [b" a\x00", b" " + b"a" * 15, b" " + b"a" * 13 + b"b", b" 200"]
    assert table.look_up(PreTokens.of(pa.array(stored + absent))).tolist() == [
        *range(len(stored)),
        *[MISSING] * 4,
    ]


def test_length_table_covers_most_pre_tokens_and_misses_are_cached(documents):
    tokenizer = load_tokenizer()
    table = fit_length_table(
        documents.where("doc_id % 2 = 0"), tokenizer, entries=20_000
    )
    held_out_texts = pa.array(values(documents.where("doc_id % 2 = 1"), "text"))
    assert np.count_nonzero(table.high) == 20_000
    assert (table.look_up(PreTokens.of(held_out_texts)) != MISSING).mean() > 0.7
    counter = TokenCounter(tokenizer, table, cache_size=10)
    counter.count(pa.array(["first zzzqq zzzqq", "second zzzqq"]))
    assert counter.cached.cache_info()[:2] == (2, 1)


def test_query_matches_tokenizer_without_shuffle(spark, data_root, documents):
    result = document_token_counts(spark, str(data_root / "sf0.01"))
    counts = [
        (key, len(text.encode()), plain_counter()(text))
        for key, text in rows(documents, "doc_id", "text")
    ]
    assert rows(result) == sorted_null_safe((*row, row[2] > 2048) for row in counts)
    assert "Exchange" not in plan(result) and True in values(result, "over_limit")


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_handles_edge_case_rows_and_column_collisions(odd_documents, name):
    docs = with_extra_columns(odd_documents, "N_TOKENS", "values")
    tokenizer = load_tokenizer(tokenizer_path(name))
    result = with_token_counts(
        docs, tokenizer, fit_length_table(docs, tokenizer, entries=50), cache_size=20
    )
    expected = [
        (len((text or "").encode()), plain_counter(name)(text))
        for text in values(docs, "text")
    ]
    assert rows(result, "n_bytes", "n_tokens") == sorted_null_safe(expected)
    assert extra_columns_preserved(result, "values")


def test_handles_long_texts_and_malformed_utf8(spark, texts, no_documents):
    tokenizer = load_tokenizer()
    empty_table = fit_length_table(no_documents, tokenizer)
    sentence = generate_text(50) + " "
    long_word = "xyz" * 100_000
    counts_df = with_token_counts(
        texts(sentence * 20_000, long_word), tokenizer, empty_table
    )
    assert rows(counts_df, "doc_id", "n_tokens") == [
        (0, 20_000 * plain_counter()(sentence)),
        (1, plain_counter()(long_word)),
    ]
    # The text deliberately contains invalid UTF-8.
    malformed_df = with_token_counts(
        spark.sql("SELECT string(X'6120FF62') AS text"), tokenizer, empty_table
    )
    assert rows(malformed_df, "n_bytes", "n_tokens") == [(4, plain_counter()("a �b"))]
    assert with_token_counts(no_documents, tokenizer, empty_table).collect() == []


def test_rejects_tokenizer_that_merges_across_word_boundaries(tmp_path):
    vocabulary = {
        token: token_id for token_id, token in enumerate(["a", " ", "a ", "a a"])
    }
    tokenizers.Tokenizer(
        tokenizers.models.BPE(vocabulary, [("a", " "), ("a ", "a")])
    ).save(str(tmp_path / "own.json"))
    with pytest.raises(ValueError, match="word boundaries"):
        load_tokenizer(str(tmp_path / "own.json"))
