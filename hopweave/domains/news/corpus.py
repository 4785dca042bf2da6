"""Deduplicate articles to their latest fetch and normalize their extractions to the graph's vocabulary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    transform,
    upper,
    when,
)

from hopweave.functions.columns import ColumnOrName
from hopweave.functions.nested import explode_with_position
from hopweave.functions.text import trim_to_null, empty_to_null, offset_of, trim
from hopweave.operators.dedup import latest_per_key

# Supported entity types and relation labels. The last entry in each tuple is the fallback for unrecognized values.
ENTITY_TYPES = (
    "Organization",
    "Person",
    "Product",
    "Event",
    "Location",
    "Work",
    "Other",
)
RELATION_LABELS = (
    "FOUNDED",
    "LEADS",
    "WORKS_FOR",
    "PLAYS_FOR",
    "ACQUIRED",
    "OWNS",
    "INVESTED_IN",
    "PARTNERED_WITH",
    "COMPETES_WITH",
    "LEGAL_DISPUTE_WITH",
    "DEVELOPED",
    "LAUNCHED",
    "CRITICIZED",
    "SUPPORTED",
    "DEFEATED",
    "PARTICIPATED_IN",
    "LOCATED_IN",
    "RELATED_TO",
)
CLAIM = "CLAIM"


def get_latest_articles(fetches: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return `url`, `fetch_id` and the given columns from the latest fetch of each article."""
    return latest_per_key(
        fetches.select("url", "fetch_id", *columns), ["url"], ["fetch_id"]
    )


def entity_key(name: ColumnOrName) -> Column:
    """Normalize an entity name to a trimmed, lowercase key, or null if the name is blank."""
    return lower(trim_to_null(name))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into sequences of Unicode letters, marks and digits."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def get_latest_extractions(
    fetches: DataFrame, *columns: str, with_spans: bool = False
) -> DataFrame:
    """Return one normalized row per extraction in each article's latest fetch, with the given article columns.

    `label` is a relation label, CLAIM, or null for a plain mention. `conforms` is true if no value had to be dropped
    or replaced by a fallback. `with_spans` adds `span_start`, the offset of the fact in the article body.
    """
    # Compute fact offsets before deduplicating to avoid shuffling article bodies.
    extractions_with_spans = transform(
        "extractions",
        lambda extraction: extraction.withField(
            "span_start", offset_of(extraction["fact"], "body")
        ),
    )
    articles = get_latest_articles(
        fetches,
        *columns,
        (extractions_with_spans if with_spans else col("extractions")).alias("notes")
    )
    extractions = explode_with_position(
        articles, "notes", "note", "extraction_no"
    ).select("url", *columns, "extraction_no", "note.*")
    keyed_extractions = extractions.withColumns(
        {
            "entity_key": entity_key("entity"),
            "target_key": entity_key("target"),
            "fact": empty_to_null("fact"),
        }
    )
    has_entity = col("entity_key").isNotNull()
    is_relation = col("target_key").isNotNull()
    normalized_relation = upper(trim("relation"))
    is_known_label = normalized_relation.isin(*RELATION_LABELS)
    is_known_type = col("entity_type").isin(*ENTITY_TYPES)
    label = (
        when(is_relation & is_known_label, normalized_relation)
        .when(is_relation, RELATION_LABELS[-1])
        .when(col("fact").isNotNull(), CLAIM)
    )
    return keyed_extractions.withColumns(
        {
            "label": when(has_entity, label),
            "entity_type": when(is_known_type, col("entity_type")).otherwise(
                ENTITY_TYPES[-1]
            ),
            "conforms": coalesce(
                has_entity & is_known_type & (~is_relation | is_known_label), lit(False)
            ),
        }
    )
