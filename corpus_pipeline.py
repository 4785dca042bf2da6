"""Prepare training tokens from raw documents: language filtering, deduplication, PII redaction, mixing and encoding.

Each stage takes (spark, docs, sf_dir), processes the full output of the previous stage, and fits any models it needs
on that data. All stages except the last preserve their input columns, regardless of column names. Every stage
processes texts of any length without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from hopweave.llm.columns import unused_column_name
from hopweave.llm.jaccard_join import drop_near_duplicates
from hopweave.llm.language import fit_languages, filter_by_language_score
from hopweave.llm.mixing import mix_sources, with_training_order
from hopweave.llm.pieces import load_vocabulary, sample_segmentations
from hopweave.llm.pii import fit_span_classifier, redact
from hopweave.plans.staging import stage_and_release
from hopweave.sources.files import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents identified as one of the languages in the `lang` column.

    Texts that are null, contain no letters, are in another language or are ambiguous are dropped. Only the text is
    scored, so a document's own `lang` may be null. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_language_score(docs, fit_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster (five-word shingles, Jaccard similarity >= 0.8).

    Null and blank texts never count as duplicates and are kept. Identical rows are reduced to one, and ties on
    `doc_id` are broken by text hash.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data by markers such as `[EMAIL]`, and bring `n_chars` of those documents up to date.

    No row is dropped, and a row without personal data, such as one with null text, stays exactly as it was.
    """
    original_length_col = unused_column_name(docs, "length")
    redacted = redact(
        docs.withColumn(original_length_col, length("text")), fit_span_classifier(docs)
    )
    n_chars = when(
        length("text") != col(original_length_col), length("text")
    ).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).drop(original_length_col)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count.

    Upsampling adds at most one identical copy of a row. Null is treated as a separate source, and texts without
    words don't count toward the word budget.
    """
    epoch_col = unused_column_name(docs, "epoch")
    order_col = unused_column_name(docs, "block_order")
    return mix_sources(
        docs, epoch=epoch_col, block_order=order_col, min_levelling=0.75
    ).rows.drop(epoch_col, order_col)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with two sampled SentencePiece encodings, one per row, and add the `training_order` sort key.

    Copies of a document are assigned to consecutive epochs and sampled independently. Empty text produces a single
    encoding with no pieces, and null text produces a single row of nulls.
    """
    sample_key_col = unused_column_name(docs, "draw")
    ordered = with_training_order(docs).withColumn(
        sample_key_col, struct("doc_id", "training_order.epoch")
    )
    return sample_segmentations(ordered, load_vocabulary(), key=sample_key_col).drop(
        "text", sample_key_col
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", deduplicate),
    ("personal_data", redact_personal_data),
    ("source_mixing", balance_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table, writing intermediate results to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES[:-1]:
        docs = stage_and_release(stage_fn(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
