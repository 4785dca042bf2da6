"""Threat intelligence jobs and reports over `intel_files`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hopweave.domains.threats import (
    details,
    edits,
    feeds,
    imports,
    malware_events,
    reports,
    subscriptions,
)
from hopweave.sinks.catalog import create_scratch_namespace
from hopweave.sinks.store import TableStore
from hopweave.sources.files import read_table
from hopweave.streaming.feeds import split_into_batches


def _read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "intel_files")


def _run_in_two_batches(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame, TableStore], None]
) -> TableStore:
    """Run `job` against a new store as an initial load and an incremental load, split by `file_id`."""
    store = TableStore.scratch(spark, job.__name__)
    for batch in split_into_batches(_read_downloads(spark, data_dir), "file_id", 2):
        job(batch, store)
    return store


def pulse_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all pulse files and return the pulses with their indicator counts.

    Pulses and indicators are upserted in file order, while links are append-only. Files missing a required field
    are skipped entirely.
    """
    return imports.summarize_imported_pulses(
        _run_in_two_batches(spark, data_dir, imports.import_pulses)
    )


def pulse_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dictionary tables for tags, countries and other list fields, and return their links to pulses.

    Returns one row per pulse and entry across all revisions. Entry IDs are stable across imports.
    """
    return imports.read_dictionary_links(
        _run_in_two_batches(spark, data_dir, imports.import_dictionaries)
    )


def pulse_subscription_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the subscription log and return one row per pulse with its subscription state.

    The latest event for a pulse or its author determines `stored`, which defaults to true if there are no events.
    """
    namespace = create_scratch_namespace(spark, "subscriptions")
    for batch in split_into_batches(_read_downloads(spark, data_dir), "file_id", 2):
        subscriptions.sync_subscriptions(batch, namespace)
    pulses = subscriptions.read_synced_pulses(spark, namespace)
    return pulses.select("pulse_id", "author_name", "stored", "events", "decided_at")


def ip_feed_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all IP feed downloads and return the state of every address.

    Each download is a full snapshot of its feed. Addresses missing from the latest snapshot are kept as expired.
    """
    store = _run_in_two_batches(spark, data_dir, feeds.replace_ip_sets)
    return feeds.read_feed_addresses(store).select(
        "feed", "indicator", "is_active", "title", "expiration", "added_at"
    )


def family_domain_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all domain feed downloads and return the domains of each malware family.

    A family's pulse is created from its first file containing domains and is append-only. Returns one row per pulse
    and domain.
    """
    return feeds.read_family_domains(
        _run_in_two_batches(spark, data_dir, feeds.extend_family_pulses)
    )


def pulse_indicator_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all edit files to the current pulses and return their indicators.

    Each edit upserts an indicator, overwriting only the fields it provides. A future expiration reactivates the
    indicator unless the edit explicitly deactivates it.
    """
    downloads = _read_downloads(spark, data_dir)
    store = TableStore.scratch(spark, "edits")
    edits.start_from_pulses(downloads, store)
    edits.apply_edits(downloads, store)
    return edits.read_edited_indicators(store)


def malware_event_to_pulse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert malware events and return the resulting indicators with their pulses.

    Returns one row per attribute that is flagged for detection and has a supported type. The TLP sharing level and
    adversary are extracted from the event's tags.
    """
    store = TableStore.scratch(spark, "malware_events")
    malware_events.convert_events(_read_downloads(spark, data_dir), store)
    return malware_events.read_converted_indicators(store)


def pulse_indicator_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export supported indicators from one author's pulses modified since March 2025.

    Produces a feed for detection tools with one row per entry of a current pulse, including inactive and duplicate
    entries.
    """
    return reports.export_indicators(
        _read_downloads(spark, data_dir), author="zovaq_labs", since="2025-03-01"
    )


def pulse_top_by_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pulses by indicator count.

    Counts distinct indicators across all revisions. Each row includes the total pulse count and the maximum
    indicator count.
    """
    return reports.top_pulses_by_indicator_count(_read_downloads(spark, data_dir), k=10)


def pulse_shared_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indicators shared by multiple pulses.

    Shared infrastructure suggests a common threat actor. Returns one row per shared indicator and pulse.
    """
    return reports.find_shared_indicators(_read_downloads(spark, data_dir))


def pulse_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most recently modified pulses that mention phishing.

    Runs a case-insensitive search on the names and descriptions of current pulses. Each row includes the total
    match count.
    """
    return reports.search_pulses(_read_downloads(spark, data_dir), "phishing")


def indicator_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each queried indicator is malicious, with supporting evidence.

    Returns one row per indicator, based on its latest detail file. Pulse membership does not trigger an alert for
    a known-benign address or host.
    """
    return details.get_reputation_alerts(_read_downloads(spark, data_dir))


def indicator_detail_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten detail documents into a wide table for spreadsheets and SQL.

    Returns one row per parseable file and one column per nested field. Arrays are serialized as JSON strings
    rather than exploded.
    """
    return details.flatten_details(_read_downloads(spark, data_dir))
