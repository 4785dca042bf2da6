import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from hopweave.llm.pieces import (
    decode_pieces,
    load_vocabulary,
    sample_batch,
    sample_segmentations,
)
from hopweave.llm.queries import document_segmentations
from tests.helpers import plan, rows, values
from tests.llm.texts import extra_columns_preserved, generate_text, with_extra_columns

EDGE_CASE_TEXTS = [
    "  two  spaces ",
    "<s> <unk> <0x41>",
    "a▁b",
    "ꙮ𝒳😀 梦\x00\r\n\t",
    "é",
    " ",
    "a" * 3_000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )


def segmentation_distribution(
    processor, vocabulary, text: str, alpha: float
) -> dict[tuple, float]:
    def segment(rest: str) -> list[tuple]:
        prefixes = [
            (processor.piece_to_id(rest[:end]), end) for end in range(1, len(rest) + 1)
        ]
        return (
            [
                (piece, *tail)
                for piece, end in prefixes
                if piece
                for tail in segment(rest[end:])
            ]
            if rest
            else [()]
        )

    escaped_text = f" {text}".replace(" ", "▁")
    weights = {
        ids: math.exp(alpha * vocabulary.log_weights[list(ids)].sum())
        for ids in segment(escaped_text)
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def draw(
    vocabulary, text: str, num_runs: int, num_samples: int, alpha: float
) -> list[list[dict]]:
    seeds = np.arange(num_runs, dtype=np.uint64)
    return sample_batch(
        vocabulary, pa.array([text] * num_runs), seeds, num_samples, alpha
    ).to_pylist()


def test_exhaustive_sampling_returns_each_segmentation_once(processor, vocabulary):
    expected = segmentation_distribution(processor, vocabulary, "in the", 0.3)
    (samples,) = draw(vocabulary, "in the", 1, len(expected) + 5, 0.3)
    assert len(samples) == len(expected)
    assert {
        tuple(sample["piece_ids"]): math.exp(sample["log_prob"]) for sample in samples
    } == pytest.approx(expected)
    assert {sample["log_inclusion"] for sample in samples} == {0.0}


def test_distribution_matches_sampling_without_replacement(processor, vocabulary):
    probs = segmentation_distribution(processor, vocabulary, "to be", 0.15)
    num_runs = 12_000
    runs = draw(vocabulary, "to be", num_runs, 3, 0.15)
    pair_counts = Counter(
        (tuple(first["piece_ids"]), tuple(second["piece_ids"]))
        for first, second, _ in runs
    )
    for first in probs:
        for second in probs.keys() - {first}:
            expected = num_runs * probs[first] * probs[second] / (1 - probs[first])
            assert (
                abs(pair_counts[first, second] - expected) < 5 * math.sqrt(expected) + 2
            )
    estimates = dict.fromkeys(probs, 0.0)
    for sample in (sample for samples in runs for sample in samples):
        estimates[tuple(sample["piece_ids"])] += (
            math.exp(sample["log_prob"] - sample["log_inclusion"]) / num_runs
        )
    assert estimates == pytest.approx(probs, abs=0.015)


def test_samples_decode_to_original_text(texts, processor, vocabulary):
    encoded_df = sample_segmentations(texts(*EDGE_CASE_TEXTS), vocabulary, samples=3)
    for row in decode_pieces(encoded_df, vocabulary, text="decoded").collect():
        assert row.round_trip and row.decoded == row.text == processor.decode(
            row.piece_ids
        )
    assert "Exchange" not in plan(encoded_df)


def test_sampling_is_deterministic_per_key_and_seed(texts, vocabulary):
    docs = texts(generate_text(50), generate_text(50), generate_text(70, 1))

    def collect_encodings(df, seed=0):
        return rows(
            sample_segmentations(df, vocabulary, seed=seed),
            "doc_id",
            "sample_no",
            "piece_ids",
        )

    baseline = collect_encodings(docs.coalesce(1))
    assert len({tuple(ids) for _, _, ids in baseline}) == 6
    assert collect_encodings(docs.where("doc_id = 2")) == baseline[4:]
    assert collect_encodings(docs, seed=1) != baseline


def test_handles_edge_case_rows_and_column_collisions(
    odd_documents, no_documents, vocabulary
):
    result = sample_segmentations(
        with_extra_columns(odd_documents, "piece_ids", "_sample"), vocabulary
    )
    assert rows(
        result.where("doc_id IN (3, 4)"), "doc_id", "sample_no", "piece_ids"
    ) == [(3, None, None), (4, 1, [])]
    assert values(result.where("text != ''"), "round_trip") == [True] * 18
    assert result.where("doc_id = 7").select("piece_ids").distinct().count() == 2
    assert extra_columns_preserved(result, "_sample")
    assert sample_segmentations(no_documents, vocabulary).collect() == []
    assert values(
        sample_segmentations(odd_documents.where("doc_id = 3"), vocabulary), "piece_ids"
    ) == [None]


def test_decode_handles_null_special_and_invalid_ids(frame, vocabulary):
    id_lists = [None, [], [1, 2], [32_000], [-1], [None], [3 + 0xFF]]
    decoded_df = decode_pieces(
        frame("n int, piece_ids array<int>", enumerate(id_lists)), vocabulary
    )
    assert [text for _, text in rows(decoded_df, "n", "text")] == [
        None,
        "",
        "",
        None,
        None,
        None,
        "�",
    ]


def test_query_encodings_round_trip_for_every_document(
    spark, data_root, documents, vocabulary
):
    encoded_df = document_segmentations(spark, str(data_root / "sf0.01"))
    decoded_rows = rows(
        decode_pieces(encoded_df, vocabulary), "doc_id", "text", "hash(piece_ids)"
    )
    assert {row[:2] for row in decoded_rows} == set(rows(documents, "doc_id", "text"))
    assert len(set(decoded_rows)) == len(decoded_rows) > 1.9 * documents.count()
