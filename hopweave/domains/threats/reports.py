"""Searches, exports and rankings over downloaded pulses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    lower,
    when,
)

from hopweave.domains.threats.documents import (
    get_latest_pulses,
    get_valid_pulses,
    explode_indicators,
)
from hopweave.functions.text import contains_ignoring_case
from hopweave.functions.times import timestamp_literal
from hopweave.operators.dedup import latest_per_key
from hopweave.operators.joins import skew_join, with_counts
from hopweave.operators.ranking import scalar_aggregate, top_k
from hopweave.plans.staging import checkpoint

# The indicator types that detection tools can consume.
KNOWN_TYPES = (
    "IPv4",
    "IPv6",
    "domain",
    "hostname",
    "email",
    "URL",
    "URI",
    "FileHash-MD5",
    "FileHash-SHA1",
    "FileHash-SHA256",
    "FileHash-PEHASH",
    "FileHash-IMPHASH",
    "CIDR",
    "FilePath",
    "Mutex",
    "CVE",
)


def export_indicators(
    downloads: DataFrame,
    author: str | None = None,
    since: str | None = None,
    types: Sequence[str] = KNOWN_TYPES,
) -> DataFrame:
    """Return indicators of the given types from current pulses, optionally filtered by author and modified time."""
    pulse_filter = lit(True)
    if author is not None:
        pulse_filter &= lower("author_name") == lower(lit(author))
    if since is not None:
        pulse_filter &= col("modified") >= timestamp_literal(since)
    # Non-matching rows are still needed to pick the latest revision; null their indicators to reduce shuffle size.
    pulses = get_latest_pulses(
        get_valid_pulses(downloads),
        "modified",
        when(pulse_filter, col("indicators")).alias("indicators"),
    )
    entries = explode_indicators(pulses, "pulse_id", "modified").where(
        col("type").isin(*types)
    )
    return entries.select(
        "pulse_id",
        "entry_no",
        "modified",
        "indicator_id",
        "indicator",
        "type",
        "expiration",
    )


def get_active_ipv4_indicators(downloads: DataFrame) -> DataFrame:
    """Return each active IPv4 `indicator` with the number of current `pulses` that list it as active."""
    active_ipv4_expr = "filter(indicators, entry -> entry.type = 'IPv4' AND try_cast(entry.is_active AS bigint) != 0)"
    pulses = get_latest_pulses(
        get_valid_pulses(downloads),
        expr(f"array_distinct({active_ipv4_expr}.indicator) AS addresses"),
    )
    return (
        pulses.select(explode("addresses").alias("indicator"))
        .groupBy("indicator")
        .agg(count("*").alias("pulses"))
    )


def search_pulses(
    downloads: DataFrame, search_text: str, start_rank: int = 1, end_rank: int = 25
) -> DataFrame:
    """Return a page of current pulses whose name or description contains `search_text`, latest first."""
    is_match = contains_ignoring_case("name", search_text) | contains_ignoring_case(
        "description", search_text
    )
    matches = checkpoint(
        get_latest_pulses(
            get_valid_pulses(downloads), "name", "modified", is_match.alias("is_hit")
        ).where("is_hit")
    )
    page = top_k(
        matches, end_rank, [desc_nulls_last("modified"), "pulse_id"], start_rank
    )
    return page.select(
        "pulse_id",
        "place",
        "name",
        "modified",
        scalar_aggregate(matches, "count(*)").alias("matches"),
    )


def top_pulses_by_indicator_count(downloads: DataFrame, k: int) -> DataFrame:
    """Return the top `k` pulses by distinct indicator count across all revisions."""
    ids_expr = "transform(indicators, entry -> try_cast(entry.id AS bigint)) AS ids"
    files = checkpoint(
        get_valid_pulses(downloads).selectExpr(
            "pulse_id", "file_id", "name", "description", ids_expr
        )
    )
    links = files.select("pulse_id", explode("ids").alias("indicator_id"))
    counts = links.groupBy("pulse_id").agg(
        countDistinct("indicator_id").alias("indicator_count")
    )
    pulses = checkpoint(
        with_counts(get_latest_pulses(files, "name", "description"), counts, "pulse_id")
    )
    return top_k(pulses, k, [desc("indicator_count"), "pulse_id"]).select(
        "pulse_id",
        "place",
        "name",
        "description",
        "indicator_count",
        scalar_aggregate(pulses, "count(*)").alias("all_pulses"),
        scalar_aggregate(pulses, "max(indicator_count)").alias("max_count"),
    )


def find_shared_indicators(downloads: DataFrame) -> DataFrame:
    """Return the pulse-indicator links for indicators that have appeared in two or more pulses."""
    files = checkpoint(
        get_valid_pulses(downloads).select("pulse_id", "file_id", "name", "indicators")
    )
    entries = explode_indicators(files, "pulse_id", "file_id")
    links = entries.select("indicator_id", "pulse_id").distinct()
    shared_indicators = (
        links.groupBy("indicator_id")
        .agg(count("*").alias("pulse_count"))
        .where("pulse_count >= 2")
    )
    order_columns = ["file_id", "entry_no"]
    indicators = latest_per_key(
        entries.select("indicator_id", "indicator", "type", *order_columns),
        ["indicator_id"],
        order_columns,
    )
    enriched_links = skew_join(
        links, indicators.join(shared_indicators, "indicator_id"), "indicator_id"
    )
    return skew_join(
        enriched_links, get_latest_pulses(files, "name"), "pulse_id"
    ).selectExpr(
        "indicator_id",
        "pulse_id",
        "indicator",
        "type",
        "name AS pulse_name",
        "pulse_count",
    )
