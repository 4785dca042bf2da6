"""Builds the metadata graph, which needs no extraction: articles, outlets, authors and categories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    max_by,
    sha2,
    struct,
    xxhash64,
)

from hopweave.functions.columns import ColumnOrName
from hopweave.functions.elements import element_id
from hopweave.functions.text import trim_to_null, padded_id
from hopweave.operators.dedup import union_all
from hopweave.operators.ordered import number_rows
from hopweave.plans.staging import checkpoint
from hopweave.sinks.store import TableStore

# Maps each edge label to its target vertex label and the article column holding the vertex name.
LINKS = {
    "PUBLISHED_BY": ("Source", "outlet"),
    "WRITTEN_BY": ("Author", "author"),
    "IN_CATEGORY": ("Category", "category"),
}


class ChecksumMismatchError(ValueError):
    """Raised when the corpus checksum doesn't match the expected value."""


def compute_corpus_checksum(fetches: DataFrame) -> str:
    """Compute a checksum over all values, independent of row order and partitioning."""
    # xxhash64 skips nulls, so add a null flag per column to distinguish (x, NULL) from (NULL, x).
    row_hash = xxhash64(
        *[part for name in sorted(fetches.columns) for part in (isnull(name), name)]
    )
    digest_input = concat_ws(":", count("*"), F.sum(row_hash.cast("decimal(38,0)")))
    return fetches.agg(sha2(digest_input, 256)).first()[0]


def build_metadata_graph(
    fetches: DataFrame, store: TableStore, expected_checksum: str | None = None
) -> None:
    """Write a table per label, the JSON-lines exports `vertices` and `edges`, and a `manifest` of counts.

    Article IDs are assigned in order of first fetch, and every element references one as its provenance. A changed
    corpus would silently shift those IDs, so nothing is written if `expected_checksum` doesn't match.
    """
    checksum = compute_corpus_checksum(fetches)
    if expected_checksum not in (None, checksum):
        raise ChecksumMismatchError(
            f"the corpus has checksum {checksum}, not {expected_checksum}"
        )

    articles = _assign_article_ids(fetches)
    article_id = element_id("Article", "doc_id")
    vertices = {
        "Article": articles.select(
            article_id.alias("element_id"), "doc_id", "url", "title", "published_at"
        )
    }
    edges = {}
    for edge_label, (label, column) in LINKS.items():
        linked_articles = articles.withColumn("name", trim_to_null(column)).where(
            "name IS NOT NULL"
        )
        first_doc_per_name = linked_articles.groupBy("name").agg(
            _format_doc_id(F.min("number"))
        )
        vertices[label] = first_doc_per_name.withColumn(
            "element_id", element_id(label, "name")
        )
        edges[edge_label] = linked_articles.select(
            article_id.alias("source_id"),
            element_id(label, "name").alias("target_id"),
            "doc_id",
        )
    store.commit({**vertices, **edges})

    exports = {
        name: union_all(
            store[label].withColumn("label", lit(label)) for label in labels
        )
        for name, labels in (("vertices", vertices), ("edges", edges))
    }
    counts = [
        expr(f"count_if(label = '{label}') AS {label}") for label in (*vertices, *edges)
    ]
    manifest = union_all(exports.values()).agg(
        lit(checksum).alias("input_checksum"), struct(*counts).alias("counts")
    )
    store.commit({**exports, "manifest": manifest}, file_format="json")


def read_metadata_edges(store: TableStore) -> DataFrame:
    """Read all stored metadata edges, joined to their source article."""
    edges = union_all(
        store[label].withColumn("edge_label", lit(label)) for label in LINKS
    )
    return edges.join(store["Article"], "doc_id").select(
        "doc_id", "edge_label", "target_id", "url", "published_at"
    )


def _format_doc_id(number: ColumnOrName) -> Column:
    return padded_id("article_", number, width=5).alias("doc_id")


def _assign_article_ids(fetches: DataFrame) -> DataFrame:
    attributes = struct(
        "title", "published_at", *[column for _, column in LINKS.values()]
    )
    articles = fetches.groupBy("url").agg(
        F.min("fetch_id").alias("first_fetch"),
        max_by(attributes, "fetch_id").alias("last"),
    )
    numbered = number_rows(articles, "number", order=["first_fetch"], first=0)
    return checkpoint(
        numbered.select("url", "number", _format_doc_id("number"), "last.*")
    )
