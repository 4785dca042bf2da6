"""Document graph jobs over `articles` and the `qa` folder of `csv_lines`."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.domains.news import (
    answers,
    bridges,
    entities,
    extraction,
    metadata,
    refresh,
)
from hopweave.domains.news.chunks import chunk_articles
from hopweave.domains.news.corpus import get_latest_articles, get_latest_extractions
from hopweave.sinks.store import TableStore
from hopweave.sources.csv_exports import CsvExport
from hopweave.sources.files import read_table, table_path
from hopweave.streaming.feeds import stream_files


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles")


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return CsvExport.read(spark, data_dir, "qa", bridges.QUESTION_TABLES).table(
        "questions"
    )


def article_metadata_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph of articles, outlets, authors and categories, and return its edges.

    One row per article and non-blank outlet, author or category. Later fetches never change an article's ID.
    """
    store = TableStore.scratch(spark, "article_graph")
    metadata.build_metadata_graph(_read_fetches(spark, data_dir), store)
    return metadata.read_metadata_edges(store)


def article_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every article into paragraph-aligned chunks of up to 5,000 characters.

    Extraction recall is higher on small chunks than on whole articles. Paragraphs are never split, so one that
    exceeds the limit becomes its own chunk.
    """
    return chunk_articles(get_latest_articles(_read_fetches(spark, data_dir), "body"))


def article_entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the entities and return one mention per article and entity.

    Names that differ only in case or surrounding whitespace resolve to the same entity. A mention uses the first
    spelling and the most frequent type.
    """
    store = TableStore.scratch(spark, "mentions")
    entities.write_mentions(_read_fetches(spark, data_dir), store)
    return store["MENTIONS"]


def article_fact_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the claims and relations and return them with their spans.

    One row per distinct fact in an article. The span gives the offsets of its sentence in the body, so that it
    can be cited.
    """
    store = TableStore.scratch(spark, "facts")
    entities.write_facts(_read_fetches(spark, data_dir), store)
    return entities.read_facts(store)


def article_graph_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for the document graph.

    One row per metric: element counts, relations per label, malformed extractions, facts with a source span, article
    coverage and orphan entities.
    """
    return entities.build_quality_report(_read_fetches(spark, data_dir))


def article_outlet_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the entities shared by each pair of outlets.

    One row per entity and pair of outlets, with each outlet's article count and latest article.
    """
    return bridges.find_outlet_bridges(_read_fetches(spark, data_dir))


def article_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetches and return processing statistics per article.

    Extraction is the expensive step, so a fetch is skipped if its body is unchanged since the URL's previous fetch.
    """
    store = TableStore.scratch(spark, "refresh")
    fetches = _read_fetches(spark, data_dir).select(
        "fetch_id", "url", "body", "extractions"
    )
    stream = stream_files(spark, table_path(data_dir, "articles"), fetches.schema)
    refresh.start_refresh_stream(stream, store, archive=fetches).awaitTermination()
    return refresh.build_refresh_report(store)


def question_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridging evidence for each question, and whether to abstain.

    Evidence is an entity that both of the question's outlets mention. Prompt injection attempts are
    flagged but don't otherwise affect the result.
    """
    return bridges.question_evidence(
        _read_questions(spark, data_dir), _read_fetches(spark, data_dir)
    )


def question_answering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each question from the facts of its two outlets, citing the supporting articles.

    One row per question; see `answers` for how the entity is chosen.
    """
    return answers.answer_questions(
        _read_questions(spark, data_dir), _read_fetches(spark, data_dir)
    )


def article_entity_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed entities, relations and claims from every chunk, using word statistics learned from the corpus.

    Requires no external model. `extraction.extract_with_model` produces the same schema using a language model.
    """
    return extraction.extract_with_statistics(
        article_chunks(spark, data_dir),
        get_latest_extractions(_read_fetches(spark, data_dir)),
    )
