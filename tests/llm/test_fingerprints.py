from collections import Counter

import numpy as np
import pytest

from hopweave.llm.fingerprints import (
    fingerprint_similarity,
    weighted_minhash,
    with_fingerprints,
)
from tests.helpers import plan, rows, values
from tests.llm.texts import extra_columns_preserved, generate_text, with_extra_columns


@pytest.mark.parametrize(
    ("first", "second"),
    [([1, 1, 1], [2, 2, 2]), ([0.1, 5, 40], [0.3, 7, 2]), ([9, 9, 1],) * 2],
)
def test_minhash_collision_rate_approximates_weighted_jaccard_similarity(first, second):
    terms = np.tile(np.arange(3, dtype=np.uint64), 2)
    signatures = weighted_minhash(
        terms,
        np.array(first + second),
        np.arange(6),
        np.array([0, 3, 6]),
        samples=6_000,
    )
    expected = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(expected, abs=0.02)


def test_fingerprint_similarity_estimates_weighted_word_overlap(texts, frame):
    corpus = [
        generate_text(300),
        generate_text(150) + " " + generate_text(150, 1, "bb"),
        generate_text(300, 2, "bb"),
        generate_text(300).upper(),
    ]
    result = with_fingerprints(texts(*corpus), samples=1_000)
    fingerprints = dict(rows(result, "text", "fingerprint"))
    pairs = frame(
        "text string, a string, b string",
        [(text, fingerprints[corpus[0]], fingerprints[text]) for text in corpus],
    )

    def compute_term_weights(text: str) -> Counter:
        return Counter(
            {
                word: len(word) * count
                for word, count in Counter(text.encode().lower().split()).items()
            }
        )

    for text, estimate in pairs.select(
        "text", fingerprint_similarity("a", "b")
    ).collect():
        left = compute_term_weights(corpus[0])
        right = compute_term_weights(text)
        assert estimate == pytest.approx(
            (left & right).total() / (left | right).total(), abs=0.05
        )
    assert "Exchange" not in plan(result)


def test_handles_edge_case_rows_and_column_name_collisions(odd_documents, no_documents):
    result = with_fingerprints(with_extra_columns(odd_documents, "fingerprint"))
    assert values(result.where("fingerprint = repeat('0', 512)"), "doc_id") == [3, 4, 5]
    single_doc_rows = rows(
        with_fingerprints(odd_documents.where("doc_id = 7").limit(1)),
        "doc_id",
        "fingerprint",
    )
    assert [
        row for row in rows(result, "doc_id", "fingerprint") if row[0] == 7
    ] == single_doc_rows * 2
    assert extra_columns_preserved(result)
    assert with_fingerprints(no_documents).collect() == []
    assert values(
        with_fingerprints(odd_documents.where("doc_id = 3")), "fingerprint"
    ) == ["0" * 512]
