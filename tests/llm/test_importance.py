import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hopweave.llm import importance
from hopweave.llm.importance import (
    HashedNgramFeatures,
    sample_by_importance,
    fit_importance,
    resample,
    with_importance,
)
from hopweave.llm.queries import document_importance_draw
from hopweave.sources.files import read_table
from tests.helpers import sorted_null_safe, largest_task_share, rows, values
from tests.llm.texts import extra_columns_preserved, generate_text, with_extra_columns

COLUMNS = "doc_id", "n_features", "weight", "score", "rank"


def split_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def ngram_buckets(text: str | None, max_n: int = 2) -> list[int]:
    words = split_words(text)
    ngrams = [
        words[start : start + n]
        for n in range(1, max_n + 1)
        for start in range(len(words) - n + 1)
    ]
    return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def brute_force(
    docs: list[tuple], targets: list[str], percent: int = 25
) -> list[tuple]:
    corpus = Counter(bucket for _, text in docs for bucket in ngram_buckets(text))
    target = Counter(bucket for text in targets for bucket in ngram_buckets(text))
    totals = corpus.total() + 10_000, target.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000 * math.log((target[b] + 1) * totals[0] / ((corpus[b] + 1) * totals[1]))
        )
        for b in corpus
    }
    eligible, too_short = [], []
    for key, text in docs:
        buckets = ngram_buckets(text)
        weight = sum(map(log_ratios.get, buckets)) // len(buckets) if buckets else 0
        key_hash = int(
            hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((key_hash + 0.5) / 2**32))
        )
        (eligible if len(split_words(text)) >= 20 else too_short).append(
            (key, len(buckets), weight, score)
        )
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    quota = percent * len(eligible) // 100
    return sorted_null_safe(
        (*row, rank if rank <= quota else None)
        for rank, row in enumerate(eligible + too_short, 1)
    )


@settings(deadline=None, database=None)
@given(
    st.text("aB9 _,\n\x00\x7fÉ \U0001f600", max_size=60),
    st.integers(1, 4),
    st.integers(1, 20),
)
def test_features_are_independent_of_chunk_size(text, max_n, chunk_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(importance, "_STRETCH_BYTES", chunk_bytes)
        chunks = list(HashedNgramFeatures(max_n).of(text.encode()))
    assert sum(word_count for word_count, _ in chunks) == len(split_words(text))
    assert Counter(bucket for _, buckets in chunks for bucket in buckets) == Counter(
        ngram_buckets(text, max_n)
    )


def test_query_matches_brute_force(spark, data_root, documents, many_tasks):
    data_dir = str(data_root / "sf0.01")
    result = document_importance_draw(spark, data_dir)
    targets = values(read_table(spark, data_dir, "benchmark"), "text")
    assert rows(result) == brute_force(rows(documents, "doc_id", "text"), targets)
    assert result.dtypes == [(name, "bigint") for name in COLUMNS]


def test_resample_is_biased_towards_target_and_preserves_text(texts):
    corpus = [
        generate_text(60, seed, "bb" if seed % 4 == 0 else "aa") for seed in range(800)
    ]
    sampled = resample(
        texts(*corpus),
        texts(*[generate_text(2_000, -seed, "bb") for seed in range(1_000, 1_020)]),
        percent=10,
    )
    assert sorted(values(sampled, "rank")) == list(range(1, 81))
    assert all(corpus[key] == text for key, text in rows(sampled, "doc_id", "text"))
    assert sum(values(sampled, "doc_id % 4 = 0")) > 40


def test_ties_are_broken_by_lowest_key_without_partition_skew(spark, many_tasks):
    unweighted = spark.range(3_000).selectExpr(
        "id AS doc_id", "20L AS n_words", "0L AS weight"
    )
    tied = sample_by_importance(unweighted, percent=0).selectExpr(
        "doc_id", "n_words", "-score AS weight"
    )
    sampled = sample_by_importance(tied, percent=50)
    assert rows(sampled, "doc_id", "rank") == sorted_null_safe(
        (key, key + 1 if key < 1_500 else None) for key in range(3_000)
    )
    assert largest_task_share(sampled) < 0.3


@pytest.mark.parametrize("percent", [0, 50, 100])
def test_handles_edge_case_rows_and_column_name_collisions(
    odd_documents, texts, percent
):
    docs = with_extra_columns(odd_documents, "RANK", "weight", "row", "order", "place")
    targets = [generate_text(90, 5), None, ""]
    result = sample_by_importance(
        with_importance(docs, fit_importance(docs, texts(*targets))), percent
    )
    assert rows(result, *COLUMNS) == brute_force(
        rows(docs, "doc_id", "text"), targets, percent
    )
    assert extra_columns_preserved(result, "row", "order", "place")


def test_handles_empty_corpus_or_target(odd_documents, no_documents):
    assert resample(no_documents, odd_documents).collect() == []
    expected = [
        row for row in brute_force(rows(odd_documents, "doc_id", "text"), []) if row[-1]
    ]
    assert rows(resample(odd_documents, no_documents), *COLUMNS) == expected
