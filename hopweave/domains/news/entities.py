"""Builds the extracted part of the graph: entities, mentions, claims and relations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exists, lit, min_by, struct

from hopweave.domains.news.corpus import (
    CLAIM,
    ENTITY_TYPES,
    RELATION_LABELS,
    get_latest_articles,
    get_latest_extractions,
)
from hopweave.functions.text import trim_to_null, stable_id, trim
from hopweave.operators.dedup import union_all
from hopweave.plans.staging import checkpoint
from hopweave.sinks.store import TableStore

_FACT_KEY = ["url", "entity_key", "label", "target_key", "fact"]


def _merge_mentions(mentions: DataFrame, key_cols: list[str]) -> DataFrame:
    """Aggregate mentions per key: the first name by `place`, the most frequent non-null type and total `mentions`."""
    per_type = mentions.groupBy(*key_cols, "entity_type").agg(
        F.sum("mentions").alias("mentions"),
        F.min(struct("place", "entity_name")).alias("first"),
    )
    type_mode = F.expr(
        "min_by(entity_type, struct(-mentions, entity_type)) FILTER (WHERE entity_type IS NOT NULL)"
    )
    return per_type.groupBy(*key_cols).agg(
        F.min("first")["entity_name"].alias("entity_name"),
        coalesce(type_mode, lit(ENTITY_TYPES[-1])).alias("entity_type"),
        F.sum("mentions").alias("mentions"),
    )


def write_mentions(fetches: DataFrame, store: TableStore) -> None:
    """Write one `MENTIONS` edge per article and entity, and one `Entity` row per entity in the corpus."""
    endpoints = (
        get_latest_extractions(fetches)
        .where("entity_key IS NOT NULL")
        .selectExpr(
            "url",
            """stack(2,
            entity_key, entity, entity_type, 2 * extraction_no,
            nullif(target_key, entity_key), target, NULL, 2 * extraction_no + 1
        ) AS (entity_key, entity_name, entity_type, place)""",
        )
    )
    raw_mentions = endpoints.where("entity_key IS NOT NULL").withColumns(
        {"entity_name": trim("entity_name"), "mentions": lit(1)}
    )
    mentions = checkpoint(_merge_mentions(raw_mentions, ["url", "entity_key"]))
    store.commit(
        {
            "MENTIONS": mentions.withColumn("mentions", col("mentions").cast("int")),
            "Entity": _merge_mentions(
                mentions.withColumnRenamed("url", "place"), ["entity_key"]
            ),
        }
    )


def facts(fetches: DataFrame) -> DataFrame:
    """Return each article's distinct claims and relations, with their span in the body and a stable `fact_id`."""
    labelled = get_latest_extractions(fetches, with_spans=True).where(
        "label IS NOT NULL"
    )
    deduped = labelled.groupBy(*_FACT_KEY, "span_start").agg(
        min_by("relation", "extraction_no").alias("raw_relation")
    )
    return deduped.withColumns(
        {
            "span_end": F.expr("span_start + length(fact)"),
            "fact_id": stable_id(*_FACT_KEY),
        }
    )


def write_facts(fetches: DataFrame, store: TableStore) -> None:
    """Write `Claim` vertices with their `STATES` and `ABOUT` edges, and the `relation` edges between entities."""
    all_facts = checkpoint(facts(fetches))
    claims = all_facts.where(col("label") == CLAIM)
    store.commit(
        {
            "Claim": claims.drop("target_key", "raw_relation"),
            "STATES": claims.select("url", "fact_id"),
            "ABOUT": claims.select("fact_id", "entity_key"),
            "relation": all_facts.where(col("label") != CLAIM),
        }
    )


def read_facts(store: TableStore) -> DataFrame:
    """Read the stored claims and relations with a common schema."""
    return union_all([store["Claim"], store["relation"]]).select(
        *_FACT_KEY, "span_start", "span_end", "fact_id"
    )


def build_quality_report(fetches: DataFrame) -> DataFrame:
    """Report graph size, conformance, provenance, coverage and connectivity as (`metric`, `figure`) rows."""
    has_metadata = coalesce(
        trim_to_null("outlet"), trim_to_null("author"), trim_to_null("category")
    ).isNotNull()
    has_entities = exists("extractions.entity", lambda entity: trim(entity) != "")
    articles = get_latest_articles(
        fetches, (has_metadata | has_entities).alias("covered")
    )
    extractions = get_latest_extractions(fetches, with_spans=True)
    extractions = checkpoint(
        extractions.select(
            "entity_key", "target_key", "label", "span_start", "conforms"
        )
    )
    endpoints = extractions.where("entity_key IS NOT NULL").selectExpr(
        "explode(array(entity_key, target_key)) AS key", "label"
    )
    entities = (
        endpoints.where("key IS NOT NULL")
        .groupBy("key")
        .agg(count("label").alias("facts"))
    )

    counts = union_all(
        [
            articles.selectExpr("count(*) AS articles", "count_if(covered) AS covered"),
            entities.selectExpr(
                "count(*) AS entities", "count_if(facts = 0) AS orphans"
            ),
            extractions.groupBy("label").agg(
                count("*").alias("notes"),
                count("span_start").alias("located"),
                F.expr("count_if(NOT conforms) AS faulty"),
            ),
        ]
    )

    def extraction_count_sql(condition: str) -> str:
        return f"coalesce(sum(notes) FILTER (WHERE {condition}), 0)"

    metrics = {
        "articles": "sum(articles)",
        "entities": "sum(entities)",
        "claims": extraction_count_sql(f"label = '{CLAIM}'"),
        "relations": extraction_count_sql(f"label != '{CLAIM}'"),
        **{
            f"label:{label}": extraction_count_sql(f"label = '{label}'")
            for label in RELATION_LABELS
        },
        "violations_per_1000": "try_divide(1000 * sum(faulty), sum(notes))",
        "span_pct": f"try_divide(100 * sum(if(label IS NULL, 0, located)), {extraction_count_sql('label IS NOT NULL')})",
        "coverage_pct": "try_divide(100 * sum(covered), sum(articles))",
        "orphan_pct": "try_divide(100 * sum(orphans), sum(entities))",
    }
    map_entries = ", ".join(
        f"'{name}', double({expr})" for name, expr in metrics.items()
    )
    return counts.selectExpr(f"map({map_entries}) AS figures").selectExpr(
        "explode(figures) AS (metric, figure)"
    )
