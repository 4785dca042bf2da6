import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from hopweave.llm import perplexity
from hopweave.llm.kneser_ney import HASHED_WORD_ID, count_ngrams
from hopweave.llm.perplexity import (
    flag_by_quantile,
    train_trigram_model,
    with_perplexity,
)
from hopweave.llm.queries import document_perplexity
from hopweave.sources.files import read_table
from hopweave.sources.folders import Folder
from tests.helpers import most_rows_made, plan, rows, values
from tests.llm.texts import extra_columns_preserved, with_extra_columns


class ReferenceModel:
    """Dictionary-based reference implementation of the interpolated modified Kneser-Ney formulas."""

    def __init__(self, texts: list[str]):
        self.words = {word for text in texts for word in text.split()}
        ngram_counts, self.orders = (
            Counter(ngram for text in texts for ngram in self.trigrams(text)),
            {},
        )
        for order in (3, 2, 1):
            n, contexts = Counter(ngram_counts.values()), defaultdict(dict)
            discounts = [0] + [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            for ngram, count in ngram_counts.items():
                contexts[ngram[:-1]][ngram[-1]] = count
            context_totals = {
                context: (
                    sum(successors.values()),
                    sum(discounts[min(freq, 3)] for freq in successors.values()),
                )
                for context, successors in contexts.items()
            }
            self.orders[order] = contexts, context_totals, discounts
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    def trigrams(self, text: str) -> list[tuple]:
        words = [
            "",
            "",
            *(word if word in self.words else "?" for word in text.split()),
            "",
        ]
        return list(zip(words, words[1:], words[2:], strict=False))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 2)
        contexts, context_totals, discounts = self.orders[len(ngram)]
        successors = contexts.get(ngram[:-1])
        lower_order_prob = self.probability(ngram[1:])
        if not successors:
            return lower_order_prob
        count, (total, discount_mass) = (
            successors.get(ngram[-1], 0),
            context_totals[ngram[:-1]],
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / total

    def bits_per_word(self, text: str) -> float:
        probs = [self.probability(ngram) for ngram in self.trigrams(text)]
        return -sum(map(math.log2, probs)) / len(probs)


@pytest.mark.parametrize(
    ("broadcast_words", "shard_tokens", "waves"),
    [(100_000, 1 << 20, 1), (900, 150, 2), (0, 2_000, 1)],
)
def test_scores_match_reference_model_for_any_sharding(
    documents, texts, broadcast_words, shard_tokens, waves
):
    corpus = [
        text.lower()
        for text in values(documents.where("doc_id < 150 AND n_chars < 4000"), "text")
    ]
    reference = ReferenceModel(corpus[::2])
    model = train_trigram_model(
        texts(*corpus[::2]), broadcast_words=broadcast_words, shard_tokens=shard_tokens
    )
    # Repeat one phrase to create a hot shard whose lookups are split into several groups.
    docs = texts(*corpus, *["of the " * 60] * 200)
    for text, bits in set(
        rows(with_perplexity(docs, model, waves), "text", "bits_per_word")
    ):
        assert bits == pytest.approx(reference.bits_per_word(text), abs=1e-3)


@pytest.mark.parametrize("size", [0, 1, 3_000])
def test_count_ngrams_sorts_and_counts_largest_ids_and_hashes(size):
    rng = np.random.default_rng(size)
    word_ids = np.array(
        [
            0,
            1,
            2,
            HASHED_WORD_ID - 1,
            HASHED_WORD_ID,
            HASHED_WORD_ID + 1,
            1 << 40,
            (1 << 63) - 1,
        ]
    )
    ngrams = rng.choice(word_ids, (3, size))
    distinct, counts = count_ngrams(ngrams)
    expected = Counter(map(tuple, ngrams.T.tolist()))
    assert list(zip(map(tuple, distinct.T.tolist()), counts, strict=True)) == sorted(
        expected.items()
    )
    assert count_ngrams(ngrams, np.full(size, 2))[1].tolist() == (2 * counts).tolist()


def test_model_size_grows_at_most_linearly_with_skewed_context(texts):
    def measure_model_bytes(num_docs: int) -> int:
        corpus = (
            " ".join(f"the w{doc_id}-{pos}" for pos in range(100))
            for doc_id in range(num_docs)
        )
        shards = train_trigram_model(
            texts(*corpus), broadcast_words=10, shard_tokens=4_096
        ).shards
        return values(shards, "sum(length(block))")[0]

    assert measure_model_bytes(1_000) < 11 * measure_model_bytes(100)


def test_rare_training_word_is_more_likely_than_unseen_word(texts):
    model = train_trigram_model(
        texts("the cat sat", "the dog sat", "the owl sat"), broadcast_words=2
    )
    scored_df = with_perplexity(
        texts("the owl sat", "the elk sat", "the yak sat"), model, waves=1
    )
    bits = dict(rows(scored_df, "text", "bits_per_word"))
    assert len(model.vocabulary.value.words) == 2
    assert bits["the owl sat"] < bits["the elk sat"] == bits["the yak sat"]


def test_threshold_is_computed_per_language(frame):
    scores = [
        *[("a", bits) for bits in (1.0, 2.0, 2.0, 3.0)],
        ("b", 9.0),
        ("b", 10.0),
        (None, 5.0),
        ("c", None),
    ]
    flagged_df = flag_by_quantile(
        frame("lang string, bits_per_word double", scores), 0.5
    )
    assert rows(flagged_df.where("NOT kept"), "lang", "bits_per_word") == [
        ("a", 3.0),
        ("b", 10.0),
        ("c", None),
    ]
    assert dict(rows(flagged_df, "lang", "max_perplexity")) == {
        "a": 4.0,
        "b": 512.0,
        None: 32.0,
        "c": None,
    }


def test_query_rejects_most_low_quality_documents_without_training_leakage(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    flagged_df = document_perplexity(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id", "left"
    )
    keep_rate = dict(
        rows(
            flagged_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert (
        keep_rate[0] < 0.3 and keep_rate[None] > 0.8 and keep_rate[1] > keep_rate[None]
    )
    medians = dict(rows(flagged_df.groupBy("quality").agg({"perplexity": "median"})))
    assert 0.8 < medians[1] / medians[None] < 1.2


def test_handles_edge_case_rows_and_column_collisions(odd_documents):
    docs = with_extra_columns(
        odd_documents, "perplexity", "reference", "_score", "bits"
    )
    flagged_df = flag_by_quantile(
        with_perplexity(docs, train_trigram_model(docs), waves=1), 1.0
    )
    assert rows(flagged_df.where("NOT kept"), "doc_id", "perplexity") == [
        (3, None),
        (4, None),
        (5, None),
    ]
    assert (
        flagged_df.count() == 11
        and len(set(values(flagged_df.where("doc_id IN (7, 8)"), "perplexity"))) == 3
    )
    assert extra_columns_preserved(flagged_df, "reference", "_score", "bits")


def test_dropped_text_column_is_not_shuffled(texts, many_tasks):
    docs = texts("a b c", "a b d")
    plan_nodes = plan(
        with_perplexity(docs, train_trigram_model(docs), waves=1).drop("text")
    ).split("\n\n")
    assert not any("text#" in node for node in plan_nodes if ") Exchange" in node)


def test_empty_training_set_gives_uniform_distribution(no_documents, texts):
    model = train_trigram_model(no_documents)
    assert values(
        with_perplexity(texts("any words"), model, waves=1), "perplexity"
    ) == [2.0]
    assert (
        flag_by_quantile(with_perplexity(no_documents, model, waves=1)).collect() == []
    )


def test_scoring_does_not_emit_row_per_document_and_shard(spark, texts):
    rng = np.random.default_rng(1)
    corpus = [
        " ".join(f"w{word}" for word in rng.integers(200, size=100))
        for _ in range(3_000)
    ]
    model = train_trigram_model(texts(*corpus[:100]), shard_tokens=250)
    with most_rows_made(spark) as max_output_rows:
        scored_df = with_perplexity(texts(*corpus).coalesce(2), model, waves=1)
        assert values(scored_df, "count(perplexity)") == [len(corpus)]
    assert max_output_rows() < 3 * len(corpus)


def test_shared_count_lookup_does_not_emit_row_per_requested_bigram(spark, texts):
    rng, num_tokens = np.random.default_rng(2), 20_000
    corpus = [
        " ".join(f"w{word}" for word in rng.integers(100, size=100))
        for _ in range(num_tokens // 100)
    ]
    with most_rows_made(spark) as max_output_rows:
        train_trigram_model(texts(*corpus), shard_tokens=150)
    assert max_output_rows() < num_tokens


def test_model_files_are_deleted_before_training_next_fold(spark, texts, monkeypatch):
    model_files, leaked_files = [], []

    def train_and_track_files(*args, **kwargs):
        leaked_files.extend(
            file for file in model_files if Folder(spark, file).exists()
        )
        model = train_trigram_model(*args, **kwargs)
        model_files.extend(model.shards.inputFiles())
        return model

    monkeypatch.setattr(perplexity, "train_trigram_model", train_and_track_files)
    docs = texts(*(f"the cat sat on mat {i}" for i in range(20)))
    assert values(
        perplexity.with_held_out_perplexity(docs, docs, waves=1), "count(perplexity)"
    ) == [20]
    assert model_files and not leaked_files
