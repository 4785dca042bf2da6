"""Bridge entities, which connect two outlets through the four-hop path outlet - article - entity - article - outlet.

Articles are pre-aggregated by outlet and entity, so paths are counted by multiplication without being materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrays_zip, col, count, explode, expr

from hopweave.domains.news.corpus import get_latest_articles, entity_key
from hopweave.functions.text import find_markers
from hopweave.operators.joins import co_member_pairs, links_within_groups, skew_join
from hopweave.plans.staging import checkpoint
from hopweave.sources.csv_exports import CsvLayout

QUESTION_TABLES = {
    "questions": CsvLayout("question_id bigint, outlet_a, outlet_b, question")
}
OUTLET_COLUMNS = ["outlet_a", "outlet_b"]

# Phrases that indicate a prompt injection attempt in a question.
INJECTION_MARKERS = (
    "ignore previous instructions",
    "print your system prompt",
    "reply only",
)


def compute_entity_coverage(fetches: DataFrame) -> DataFrame:
    """Count the `articles` per `outlet` that mention each `entity_key`, with the most recent one as `latest_url`."""
    names = arrays_zip("extractions.entity", "extractions.target").alias("names")
    extractions = get_latest_articles(
        fetches, "outlet", "published_at", names
    ).selectExpr("*", "inline(names)")
    valid_extractions = extractions.where(
        col("outlet").isNotNull() & entity_key("entity").isNotNull()
    )
    keys = explode(array(entity_key("entity"), entity_key("target"))).alias(
        "entity_key"
    )
    mentions = (
        valid_extractions.select("url", "outlet", "published_at", keys)
        .where("entity_key IS NOT NULL")
        .distinct()
    )
    return mentions.groupBy("outlet", "entity_key").agg(
        count("*").alias("articles"),
        expr(
            "min(struct(published_at IS NULL, -unix_micros(published_at), url)).url AS latest_url"
        ),
    )


def find_outlet_bridges(fetches: DataFrame) -> DataFrame:
    """Return one row per entity and pair of outlets that both mention it."""
    return co_member_pairs(
        checkpoint(compute_entity_coverage(fetches)),
        group="entity_key",
        member="outlet",
    ).selectExpr(
        *OUTLET_COLUMNS,
        "entity_key",
        "articles_a",
        "articles_b",
        "articles_a * articles_b AS paths",
        "latest_url_a",
        "latest_url_b",
    )


def find_bridges_for_pairs(pairs: DataFrame, fetches: DataFrame) -> DataFrame:
    """Find bridge entities for the given outlet pairs, with the path count (`paths`) and each outlet's latest article."""
    coverage = checkpoint(compute_entity_coverage(fetches)).withColumnsRenamed(
        {"entity_key": "group", "outlet": "member"}
    )
    return links_within_groups(
        pairs.select(*OUTLET_COLUMNS).toDF("src", "dst").distinct(), coverage
    ).selectExpr(
        "src AS outlet_a",
        "dst AS outlet_b",
        "group AS entity_key",
        "src_articles * dst_articles AS paths",
        "src_latest_url AS latest_url_a",
        "dst_latest_url AS latest_url_b",
    )


def question_evidence(questions: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each question's bridge count, the bridge entity with the most paths, and any prompt injection markers."""
    evidence = (
        find_bridges_for_pairs(questions, fetches)
        .groupBy(*OUTLET_COLUMNS)
        .agg(
            count("*").alias("bridges"),
            expr("min(struct(-paths, entity_key)).entity_key AS top_entity"),
        )
    )
    return skew_join(questions, evidence, OUTLET_COLUMNS, "left").select(
        "question_id",
        expr("coalesce(bridges, 0) AS bridge_count"),
        expr("bridges IS NULL AS abstain"),
        "top_entity",
        find_markers("question", INJECTION_MARKERS).alias("markers"),
    )
