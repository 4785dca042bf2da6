"""Check that results are deterministic, since a retried task may see a different row order and batching."""

import pytest

from hopweave.llm.fingerprints import with_fingerprints
from hopweave.llm.importance import resample
from hopweave.llm.jaccard_join import near_duplicate_groups
from hopweave.llm.language import fit_languages, identify_language
from hopweave.llm.mixing import mix_sources
from hopweave.llm.perplexity import train_trigram_model, with_perplexity
from hopweave.llm.pieces import load_vocabulary, sample_segmentations
from hopweave.llm.pii import fit_span_classifier, redact
from hopweave.llm.quality_rules import score_quality, compute_text_stats
from hopweave.llm.sharding import assign_shards, build_directory
from hopweave.llm.token_counts import (
    fit_length_table,
    load_tokenizer,
    with_token_counts,
)
from hopweave.llm.toxicity import fit_toxicity, score_toxicity
from hopweave.plans.staging import stage
from hopweave.sources.files import read_table
from tests.helpers import rows
from tests.test_recovery import simulate_executor_loss

OPERATORS = {
    "language": lambda docs, labels: identify_language(docs, fit_languages(docs)),
    "pieces": lambda docs, labels: sample_segmentations(docs, load_vocabulary()),
    "toxicity": lambda docs, labels: score_toxicity(docs, fit_toxicity(docs, labels)),
    "personal data": lambda docs, labels: redact(docs, fit_span_classifier(docs)),
    "perplexity": lambda docs, labels: with_perplexity(
        docs, train_trigram_model(docs.where("doc_id % 2 = 0"))
    ),
    "mixing": lambda docs, labels: mix_sources(docs, block_docs=8).rows,
    "quality rules": lambda docs, labels: score_quality(compute_text_stats(docs)),
    "sharding": lambda docs, labels: assign_shards(
        docs, build_directory(docs, shard_bytes=20_000)
    ),
    "near duplicates": lambda docs, labels: near_duplicate_groups(docs),
    "fingerprints": lambda docs, labels: with_fingerprints(docs),
    "token counts": lambda docs, labels: with_token_counts(
        docs, tok := load_tokenizer(), fit_length_table(docs, tok)
    ),
    "importance": lambda docs, labels: resample(
        docs, docs.where("lang = 'de'"), percent=90
    ),
}


def rounded_rows(df):
    return rows(
        df,
        *[
            f"round({name}, 9)" if dtype == "double" else name
            for name, dtype in df.dtypes
        ],
    )


@pytest.mark.parametrize("operator", OPERATORS)
def test_results_are_unchanged_by_repartitioning_and_executor_loss(
    spark, data_root, documents, operator
):
    docs = documents.where("doc_id < 300")
    labels = read_table(spark, str(data_root / "sf0.01"), "labels")
    expected = rounded_rows(OPERATORS[operator](docs, labels))
    result = OPERATORS[operator](
        stage(docs.repartition(3).sortWithinPartitions("text")), labels
    )
    simulate_executor_loss(spark)
    assert rounded_rows(result) == expected and len(expected) > 200
