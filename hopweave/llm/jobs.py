"""Commands for incrementally processing a growing corpus: `python -m hopweave.llm <command>`.

Models are fitted once and saved. Commands that add columns read their source directory as a stream, so each run
processes only the files added since the previous run, and an interrupted run resumes without duplicating rows. Use
only one model or tokenizer per output directory.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from hopweave.commands import build_command_parser, named
from hopweave.llm import clustering, importance, saved_models, token_counts
from hopweave.session import build_session


def count_tokens(
    spark: SparkSession, source: str, output: str, tokenizer: str | None = None
) -> None:
    """Append documents from new files to the output, with their byte and token counts."""
    loaded_tokenizer = token_counts.load_tokenizer(tokenizer)
    length_table = token_counts.fit_length_table(
        spark.read.parquet(source), loaded_tokenizer
    )
    _apply_to_new_files(
        spark,
        source,
        output,
        lambda docs: token_counts.with_token_counts(
            docs, loaded_tokenizer, length_table
        ),
    )


def fit_importance(spark: SparkSession, source: str, target: str, model: str) -> None:
    """Fit and save an importance model of the word n-grams that distinguish the target texts from the corpus."""
    fitted_model = importance.fit_importance(
        spark.read.parquet(source), spark.read.parquet(target)
    )
    saved_models.save_importance(spark, fitted_model, model)


def weigh(spark: SparkSession, source: str, model: str, output: str) -> None:
    """Append documents from new files to the output, with importance weights from a saved model."""
    loaded_model = saved_models.load_importance(spark, model)
    _apply_to_new_files(
        spark,
        source,
        output,
        lambda docs: importance.with_importance(docs, loaded_model),
    )


def draw(
    spark: SparkSession,
    source: str,
    output: str,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
) -> None:
    """Write a sample of all weighted documents to a new directory, favouring those that resemble the target."""
    ranked = importance.sample_by_importance(
        spark.read.parquet(source),
        percent,
        min_words,
        seed,
        tie_break=[xxhash64("text")],
    )
    ranked.where("rank IS NOT NULL").write.parquet(output)


def fit_clusters(
    spark: SparkSession,
    source: str,
    model: str,
    dimensions: int,
    clusters: int,
    rounds: int = 10,
) -> None:
    """Cluster all embeddings, and save the centroids with each cluster's size and inertia as a model."""
    fitted_model = clustering.fit_centroids(
        spark.read.parquet(source),
        clustering.QuantizationGrid(dimensions),
        clusters,
        rounds,
    )
    saved_models.save_clustering(fitted_model, model)


def assign_clusters(spark: SparkSession, source: str, model: str, output: str) -> None:
    """Append valid embeddings from new files to the output, with their nearest centroid from a saved model."""
    loaded_model = saved_models.load_clustering(spark, model)
    _apply_to_new_files(
        spark, source, output, lambda df: clustering.assign_clusters(df, loaded_model)
    )


def _apply_to_new_files(
    spark: SparkSession,
    source: str,
    output: str,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    stream = spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)
    writer = transform(stream).writeStream.trigger(availableNow=True)
    writer.start(
        output, "parquet", checkpointLocation=f"{output}/_checkpoint"
    ).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    commands = named(
        [count_tokens, fit_importance, weigh, draw, fit_clusters, assign_clusters]
    )
    options = vars(
        build_command_parser(
            "hopweave.llm", "Jobs over a growing corpus.", commands
        ).parse_args(argv)
    )
    options.pop("command")(
        SparkSession.getActiveSession() or build_session(), **options
    )
