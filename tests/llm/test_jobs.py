"""Tests for the CLI commands, using synthetic rows that arrive in two batches."""

from hashlib import sha256
from math import floor, log

import pytest

from hopweave.llm.clustering import QuantizationGrid, fit_centroids
from hopweave.llm.importance import fit_importance, with_importance
from hopweave.llm.jobs import main
from hopweave.llm.saved_models import (
    load_clustering,
    load_importance,
    save_clustering,
    save_importance,
)
from hopweave.llm.token_counts import load_tokenizer
from tests.helpers import sorted_null_safe, rows

DOCS_SCHEMA = "doc_id bigint, text string"
EARLY = [(1, "Red fish, blue fish."), (2, None), (3, "one old tree")]
LATE = [(4, "red fish é"), (5, "")]


def run(command: str, **options) -> None:
    main(
        [
            command,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


def gumbel_noise(key: int) -> int:
    uniform = (int(sha256(f"7:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
    return floor(-1000 * log(-log(uniform)))


def test_count_tokens_processes_documents_incrementally(spark, frame, tmp_path):
    source = f"{tmp_path}/docs"
    output = f"{tmp_path}/counted"
    for batch in (EARLY, LATE):
        frame(DOCS_SCHEMA, batch).coalesce(1).write.parquet(source, "append")
        run("count-tokens", source=source, output=output)
    count_tokens = load_tokenizer().open()[0]
    expected = [
        (key, text, len((text or "").encode()), count_tokens(text or ""))
        for key, text in EARLY + LATE
    ]
    assert rows(spark.read.parquet(output)) == sorted_null_safe(expected)


def test_new_documents_are_weighted_by_saved_model_and_included_in_sampling(
    spark, frame, texts, tmp_path
):
    source, target, model, weighted_path, sample_path = (
        f"{tmp_path}/{name}" for name in "abcde"
    )
    frame(DOCS_SCHEMA, EARLY).coalesce(1).write.parquet(source)
    texts("red fish é " * 500).write.parquet(target)
    run("fit-importance", source=source, target=target, model=model)
    fitted = fit_importance(spark.read.parquet(source), spark.read.parquet(target))
    assert load_importance(spark, model) == fitted
    with pytest.raises(Exception, match="already exists"):
        save_importance(spark, fitted, model)

    frame(DOCS_SCHEMA, LATE).coalesce(1).write.parquet(source, "append")
    run("weigh", source=source, model=model, output=weighted_path)
    assert rows(spark.read.parquet(weighted_path)) == rows(
        with_importance(spark.read.parquet(source), fitted)
    )
    run("draw", source=weighted_path, output=sample_path, percent=67, min_words=1)
    eligible = rows(
        spark.read.parquet(weighted_path).where("n_words > 0"),
        "doc_id",
        "weight",
        "text",
    )
    first, second, _ = sorted(
        ((weight + gumbel_noise(key), text) for key, weight, text in eligible),
        reverse=True,
    )
    assert rows(spark.read.parquet(sample_path), "rank", "score", "text") == [
        (1, *first),
        (2, *second),
    ]


def test_new_embeddings_are_assigned_to_saved_centroids(spark, frame, tmp_path):
    source, model, output = (f"{tmp_path}/{name}" for name in "abc")
    schema = "vec_id bigint, embedding array<float>"
    frame(schema, [(1, [0, 0]), (2, [8, 8])]).coalesce(1).write.parquet(source)
    run("fit-clusters", source=source, model=model, dimensions=2, clusters=2)
    frame(schema, [(3, [7, 8]), (4, [1]), (5, None)]).coalesce(1).write.parquet(
        source, "append"
    )
    run("assign-clusters", source=source, model=model, output=output)
    assignments = spark.read.parquet(output).join(
        load_clustering(spark, model).summary, "cluster"
    )
    expected = [(1, [0, 0], 0), (2, [8192, 8192], 0), (3, [8192, 8192], 1024**2)]
    assert rows(assignments, "vec_id", "centroid", "distance") == expected


def test_empty_clustering_round_trip_preserves_quantization_grid(
    spark, frame, tmp_path
):
    save_clustering(
        fit_centroids(
            frame("vec_id int, embedding array<float>"), QuantizationGrid(3, 0.5), 2
        ),
        f"{tmp_path}/model",
    )
    loaded = load_clustering(spark, f"{tmp_path}/model")
    assert loaded.grid == QuantizationGrid(3, 0.5) and loaded.centroids.shape == (0, 3)
