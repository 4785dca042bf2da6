"""Ingest plain-text IP address and domain feeds with one entry per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, min_by, split

from hopweave.functions.columns import ColumnOrName, as_column
from hopweave.functions.nested import explode_with_position
from hopweave.functions.text import trim
from hopweave.operators.dedup import first_per_key, latest_per_key
from hopweave.operators.joins import semi_join, skew_join
from hopweave.operators.merge import find_new_rows, union_with_stored
from hopweave.plans.staging import checkpoint, stage
from hopweave.sinks.store import TableStore

# Labels for the pulses and indicators created from domain feeds.
FAMILY_PULSE_SUFFIX = " - Malware Domain Feed"
DOMAIN_TYPE = "hostname"
DOMAIN_TITLE = "Command and Control"

_FEED_KEYS = {"feed": ["feed"], "feed_indicator": ["feed", "indicator"]}
_OCTET_PATTERN = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def is_ipv4(text: ColumnOrName) -> Column:
    """Return whether the text is a dotted-decimal IPv4 address without leading zeros."""
    return as_column(text).rlike(rf"^{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}\z")


def _filter_feed_files(downloads: DataFrame, kind: str) -> DataFrame:
    return checkpoint(
        downloads.where(col("kind") == kind).dropna(subset=["subject", "body"])
    )


def _lines(files: DataFrame) -> DataFrame:
    line_arrays = files.select(
        "subject", "file_id", "fetched_at", split("body", "\n").alias("lines")
    )
    return (
        explode_with_position(line_arrays, "lines", "line", "line_no")
        .withColumn("line", trim("line"))
        .where("line != ''")
    )


def replace_ip_sets(downloads: DataFrame, store: TableStore) -> None:
    """Replace each feed's active addresses in `feed_indicator` with its latest download and expire the rest.

    Only a feed's latest download determines an address's state, so any number of downloads is applied in one pass.
    Lines that are neither an address nor a comment are written to `invalid_lines`. Feeds absent from the batch
    aren't rewritten.
    """
    files = _filter_feed_files(downloads, "ip_feed")
    lines = (
        _lines(files)
        .where("NOT startswith(line, '#')")
        .withColumnRenamed("subject", "feed")
    )
    feed_downloads = stage(files.selectExpr("subject AS feed", "file_id", "fetched_at"))

    def read_affected_rows(table: str) -> DataFrame | None:
        if table not in store.names():
            return None
        return semi_join(
            store.latest(table, _FEED_KEYS[table]),
            "feed",
            feed_downloads.select("feed").distinct(),
        )

    feeds = latest_per_key(
        union_with_stored(read_affected_rows("feed"), feed_downloads),
        ["feed"],
        ["file_id"],
    )

    valid_entries = lines.where(is_ipv4("line")).selectExpr(
        "feed",
        "line AS indicator",
        "fetched_at AS added_at",
        "file_id AS first_file_id",
        "file_id AS last_file_id",
    )
    history = (
        union_with_stored(read_affected_rows("feed_indicator"), valid_entries)
        .groupBy("feed", "indicator")
        .agg(
            min_by("added_at", "first_file_id").alias("added_at"),
            F.min("first_file_id").alias("first_file_id"),
            F.max("last_file_id").alias("last_file_id"),
        )
    )
    indicators = skew_join(history, feeds, "feed").selectExpr(
        *history.columns,
        "last_file_id = file_id AS is_active",
        "if(last_file_id = file_id, '', 'Expired') AS title",
        "if(last_file_id = file_id, NULL, fetched_at) AS expiration",
    )
    invalid_lines = find_new_rows(
        store.get("invalid_lines"),
        lines.where(~is_ipv4("line")),
        ["file_id", "line_no"],
    )
    store.commit(
        append={
            "feed": feeds,
            "feed_indicator": indicators,
            "invalid_lines": invalid_lines,
        }
    )


def read_feed_addresses(store: TableStore) -> DataFrame:
    """Return the current state of each feed's addresses, including expired ones."""
    return store.latest("feed_indicator", _FEED_KEYS["feed_indicator"])


def extend_family_pulses(downloads: DataFrame, store: TableStore) -> None:
    """Append new malware families to `family_pulse` and new domains to `family_indicator`."""
    entries = _lines(_filter_feed_files(downloads, "domain_feed")).select(
        concat("subject", lit(FAMILY_PULSE_SUFFIX)).alias("pulse_name"),
        col("line").alias("indicator"),
        "file_id",
        "fetched_at",
    )

    def find_rows_to_insert(
        table: str, key_columns: list[str], timestamp_column: str
    ) -> DataFrame:
        first_seen = first_per_key(
            entries.select(
                *key_columns, "file_id", col("fetched_at").alias(timestamp_column)
            ),
            key_columns,
            ["file_id"],
        )
        return find_new_rows(store.get(table), first_seen.drop("file_id"), key_columns)

    new_domains = find_rows_to_insert(
        "family_indicator", ["pulse_name", "indicator"], "added_at"
    )
    store.commit(
        append={
            "family_pulse": find_rows_to_insert(
                "family_pulse", ["pulse_name"], "pulse_created_at"
            ),
            "family_indicator": new_domains.withColumns(
                {"type": lit(DOMAIN_TYPE), "title": lit(DOMAIN_TITLE)}
            ),
        }
    )


def read_family_domains(store: TableStore) -> DataFrame:
    """Return each stored domain joined to its malware family's pulse."""
    domains = skew_join(store["family_indicator"], store["family_pulse"], "pulse_name")
    return domains.select(
        "pulse_name", "indicator", "type", "title", "added_at", "pulse_created_at"
    )
