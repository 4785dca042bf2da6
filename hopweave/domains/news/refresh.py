"""Incrementally refreshes extractions from a stream of fetches, processing only changed articles."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, max_by
from pyspark.sql.streaming import StreamingQuery

from hopweave.functions.nested import explode_with_position
from hopweave.functions.text import content_hash
from hopweave.operators.joins import semi_join, with_counts
from hopweave.operators.merge import find_new_rows, union_with_stored
from hopweave.operators.ordered import running_max, with_running
from hopweave.plans.staging import stage
from hopweave.sinks.store import TableStore
from hopweave.streaming.ingest import Commit, follow


class OutOfOrderFetchError(RuntimeError):
    """Raised when a late-arriving fetch shows that a fetch skipped as unchanged should have been processed."""


def start_refresh_stream(
    fetches: DataFrame,
    store: TableStore,
    interval: str | None = None,
    archive: DataFrame | None = None,
) -> StreamingQuery:
    """Process each fetch whose body differs from the previous fetch of its URL, ordered by `fetch_id`.

    Appends every content hash to `fetch`, the new state of each fetched URL to `article`, and the rows of changed
    articles to `extraction`, where they supersede earlier versions. Nothing is rewritten for other articles.

    Fetches may be duplicated or arrive out of order. If a late one makes a skipped fetch the article's latest
    change, that fetch is read from `archive`, a table of all fetches; without an archive the stream fails.
    """
    return follow(
        fetches,
        store,
        "fetches",
        partial(_process_batch, store, archive),
        interval=interval,
    )


def read_article_state(store: TableStore) -> DataFrame:
    """Return the current content hash and counters for each URL."""
    return store.latest("article", ["url"])


def stored_extractions(store: TableStore) -> DataFrame:
    """Return the extractions from each article's latest processed fetch."""
    extractions = semi_join(
        store["extraction"], "fetch_id", read_article_state(store), "stored_fetch_id"
    )
    # Late arrivals can make a fetch the latest change a second time, which appends its rows again.
    return extractions.dropDuplicates(["fetch_id", "extraction_no"])


def build_refresh_report(store: TableStore) -> DataFrame:
    """Return each URL's current state with its fetch, processed fetch and stored extraction counts."""
    counts = (
        stored_extractions(store)
        .groupBy("url")
        .agg(count("*").alias("stored_extractions"))
    )
    return with_counts(read_article_state(store), counts, "url")


def _process_batch(
    store: TableStore, archive: DataFrame | None, batch: DataFrame, commit: Commit
) -> None:
    hashes = stage(
        batch.select("url", "fetch_id", content_hash("body").alias("content_hash"))
    )
    stored_fetches = None
    if "fetch" in store.names():
        stored_fetches = stage(
            semi_join(store["fetch"], "url", hashes.select("url").distinct())
        )
    new_fetches = stage(find_new_rows(stored_fetches, hashes, ["fetch_id"]))
    articles = stage(
        _compute_article_state(union_with_stored(stored_fetches, new_fetches))
    )

    pending_ids = articles.selectExpr("stored_fetch_id AS fetch_id")
    source = batch
    if stored_fetches is not None:
        pending_ids = stage(
            pending_ids.join(
                read_article_state(store),
                expr("fetch_id = stored_fetch_id"),
                "left_anti",
            )
        )
        if not pending_ids.join(hashes, "fetch_id", "left_anti").isEmpty():
            if archive is None:
                raise OutOfOrderFetchError(
                    "fetches came out of order; pass the archive of all fetches"
                )
            source = archive
    changed = semi_join(
        source.select("url", "fetch_id", "extractions"), "fetch_id", pending_ids
    )
    extractions = (
        explode_with_position(changed, "extractions", "note", "extraction_no")
        .select("*", "note.*")
        .drop("note")
    )
    commit(
        append={"article": articles, "fetch": new_fetches, "extraction": extractions}
    )


def _compute_article_state(history: DataFrame) -> DataFrame:
    """Compute each URL's counters and latest change from its full fetch history."""
    running_aggs = {
        "previous": running_max("struct(fetch_id, content_hash)").before_row()
    }
    is_changed = "NOT content_hash <=> previous.content_hash"
    return (
        with_running(history, running_aggs, order=["fetch_id"], by=["url"])
        .groupBy("url")
        .agg(
            count("*").alias("fetches"),
            expr(f"count_if({is_changed}) AS processed"),
            expr(f"max(fetch_id) FILTER (WHERE {is_changed}) AS stored_fetch_id"),
            max_by("content_hash", "fetch_id").alias("content_hash"),
        )
    )
