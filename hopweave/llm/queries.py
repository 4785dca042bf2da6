"""Corpus queries over the `documents`, `labels`, `benchmark` and `embeddings` tables of a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    crc32,
    sha2,
    size,
    struct,
    transform,
)

from hopweave.llm.clustering import QuantizationGrid, assign_clusters, fit_centroids
from hopweave.llm.columns import unused_column_name, flatten_struct
from hopweave.llm.importance import (
    sample_by_importance,
    fit_importance,
    with_importance,
)
from hopweave.llm.jaccard_join import near_duplicate_groups
from hopweave.llm.language import fit_languages, identify_language
from hopweave.llm.mixing import mix_sources
from hopweave.llm.perplexity import flag_by_quantile, with_held_out_perplexity
from hopweave.llm.pieces import load_vocabulary, sample_segmentations
from hopweave.llm.pii import find_personal_data, fit_span_classifier
from hopweave.llm.pii_labelers import PII_TYPES
from hopweave.llm.quality_rules import score_quality, compute_text_stats
from hopweave.llm.sharding import assign_shards, build_directory, write_shards
from hopweave.llm.token_counts import (
    fit_length_table,
    load_tokenizer,
    with_token_counts,
)
from hopweave.llm.toxicity import fit_toxicity, score_toxicity
from hopweave.operators.joins import bloom_prefilter, skew_join
from hopweave.operators.ranking import scalar_aggregate
from hopweave.plans.staging import scratch_path, stage, stage_and_release
from hopweave.sources.files import read_table

_CONTEXT_TOKENS = 2048


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a deterministic fold, for train/holdout splits."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents, marked `held_out`, are excluded from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(5) == 0
    )
    predictions = identify_language(docs, fit_languages(docs.where("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_char"
    )


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two different SentencePiece encodings per document and verify each by decoding it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sample_segmentations(docs, load_vocabulary()).drop("text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for one third of them, marked `held_out`, are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "n_attacks",
        "worst_clause",
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts by type, a hash of those spans, and all spans as `kind:start:end`."""
    docs = read_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span["base"])

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_personal_data(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *[count_spans(pii_type.name) for pii_type in PII_TYPES if pii_type.base],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity under a model trained on documents labelled good, and flag those to keep.

    No document is scored by a model that was trained on it. The fraction kept in each language equals the overall
    fraction of good labels, or 1 if there are no labels.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    labels = read_table(spark, data_dir, "labels")
    num_good, num_labelled = labels.select(
        count_if(col("quality") == 1), count("quality")
    ).first()
    good_ids = stage(labels.where("quality = 1").select("doc_id"))
    train_docs = bloom_prefilter(docs, "doc_id", good_ids).join(
        good_ids, "doc_id", "left_semi"
    )
    scored = stage_and_release(with_held_out_perplexity(docs, train_docs).drop("text"))
    flagged = flag_by_quantile(scored, num_good / num_labelled if num_labelled else 1.0)
    return flagged.select(
        "doc_id", "kept", "perplexity", "max_perplexity", "bits_per_word", "lang"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample and upsample documents to balance the sources while preserving the total word count.

    The mixture closes at least 75% of the entropy gap to a uniform source distribution, unless that would take more
    than two epochs of a source. Each row has its position in the training order, its source's weight and the exponent.
    """
    mixed, plan = mix_sources(
        read_table(spark, data_dir, "documents"), min_levelling=0.75
    )
    plan_col = unused_column_name(mixed, "plan")
    weights = plan.select(struct("source", "weight", "exponent").alias(plan_col))
    return flatten_struct(
        skew_join(mixed, weights, col("source").eqNullSafe(col(plan_col)["source"])),
        plan_col,
    )


def document_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text statistics, its rule-based quality probability, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(compute_text_stats(docs).drop("text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
        "objections",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to scratch storage as size-bounded shards, and return a manifest of their contents."""
    docs = read_table(spark, data_dir, "documents")
    directory = build_directory(docs)
    written = write_shards(
        assign_shards(docs, directory), directory, scratch_path(spark, "shards")
    )
    manifest = stage(written.select("doc_id", "shard", "shard_depth", "n_bytes"))
    shard_sizes = manifest.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    return manifest.join(shard_sizes, "shard").select(*manifest.columns, "shard_bytes")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=3, percent=90
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = load_tokenizer()
    counts = with_token_counts(docs, tokenizer, fit_length_table(docs, tokenizer))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > _CONTEXT_TOKENS).alias("over_limit"),
    )


def document_importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the benchmark texts, and its rank in a 25% weighted sample.

    Documents with fewer than 20 words are excluded from sampling.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weighted = with_importance(
        docs, fit_importance(docs, read_table(spark, data_dir, "benchmark"))
    )
    sample = sample_by_importance(
        weighted.drop("text"),
        percent=25,
        min_words=20,
        seed=7,
        tie_break=[col("n_words")],
    )
    return sample.select("doc_id", "n_features", "weight", "score", "rank")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid 64-dimensional embedding to one of eight clusters, and report that cluster's inertia."""
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    clustering = fit_centroids(
        embeddings,
        QuantizationGrid(dimensions=64, scale=1024),
        clusters=8,
        rounds=10,
        seed=3,
    )
    cluster_stats = clustering.summary.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        scalar_aggregate(clustering.summary, "sum(inertia)").alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    assigned = assign_clusters(embeddings, clustering).join(
        broadcast(cluster_stats), "cluster"
    )
    return assigned.select("vec_id", "cluster", "distance", *cluster_stats.columns[1:])
