import random
import re
from collections import Counter

import numpy as np
import pytest

from hopweave.llm.quality_rules import score_quality, compute_text_stats
from hopweave.llm.queries import document_rule_quality
from hopweave.llm.weak_labels import fit_label_model
from hopweave.sources.files import read_table
from tests.helpers import plan, rows, values
from tests.llm.texts import extra_columns_preserved, generate_text, with_extra_columns


def reference_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_stats_match_reference_counts(texts):
    rng = random.Random(0)
    parts = [
        "a ",
        "b ",
        "A ",
        "ab",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "😀",
        "#",
        "<|",
        " ",
    ]
    stats_df = compute_text_stats(
        texts(*["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(800)])
    )
    for row in stats_df.collect():
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == reference_counts(row.text)
    assert not re.search("Python|Exchange", plan(stats_df))


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.95, 0.9, 0.7, 0.6, 0.85])
    specificity = np.array([0.9, 0.65, 0.95, 0.6, 0.8])
    is_positive = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(
        is_positive, sensitivity, specificity
    )
    votes = np.where(is_correct == is_positive, 1, -1) * (rng.random((40_000, 5)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert np.hstack(model) == pytest.approx(
        [0.7, *sensitivity, *specificity], abs=0.02
    )


def test_tolerates_one_rule_violation_but_rejects_several(texts):
    clean_texts = [generate_text(120, seed) for seed in range(40)]
    # Synthetic texts, deliberately corrupted for the test.
    corrupted_texts = [text.upper().replace(" ", "$$$ ") for text in clean_texts[:8]]
    unpunctuated_text = generate_text(120, 77).replace(".", "\n")
    scored_df = score_quality(
        compute_text_stats(texts(unpunctuated_text, *corrupted_texts, *clean_texts))
    )
    assert rows(scored_df.where("doc_id = 0"), "kept", "objections") == [
        (True, ["finished_lines"])
    ]
    assert rows(scored_df.where("NOT kept"), "doc_id", "base_failed") == [
        (doc_id, False) for doc_id in range(1, 9)
    ]


def test_predictions_agree_with_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scored_df = document_rule_quality(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    agreement = values(scored_df.where("n_words >= 50"), "int(kept) = quality")
    assert sum(agreement) / len(agreement) > 0.98


def test_handles_edge_case_rows_and_column_collisions(odd_documents, no_documents):
    result = score_quality(
        compute_text_stats(
            with_extra_columns(odd_documents, "kept", "N_WORDS", "_words", "votes")
        )
    )
    assert values(
        result.where("base_failed AND NOT kept AND n_words = 0"), "doc_id"
    ) == [3, 4, 5]
    assert result.where("kept").count() == 8
    assert extra_columns_preserved(result, "_words", "votes")
    assert score_quality(compute_text_stats(no_documents)).collect() == []
