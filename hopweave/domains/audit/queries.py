"""Audit jobs and reports over `audit_files`."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.domains.audit import investigation, load
from hopweave.domains.audit.records import parse_log_records, with_resource_refs
from hopweave.domains.threats.reports import get_active_ipv4_indicators
from hopweave.graph.model import PropertyGraph
from hopweave.sinks.store import TableStore
from hopweave.sources.files import read_table


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_log_records(read_table(spark, data_dir, "audit_files"))


def _load_graph(spark: SparkSession, data_dir: str) -> PropertyGraph:
    return investigation.build_activity_graph(
        with_resource_refs(_read_records(spark, data_dir))
    )


def audit_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs into tables and return the event table.

    One row per record in each readable file, including duplicates; missing strings default to empty. Account,
    identity, session and resource tables are also written so downstream queries don't have to reparse the JSON.
    """
    store = TableStore.scratch(spark, "audit")
    load.load_logs(read_table(spark, data_dir, "audit_files"), store)
    return store["event"]


def audit_event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid events and return the quarantined records with their failure reasons.

    One row per record with a missing required field or an invalid timestamp, listing the rules it failed. An
    unreadable file produces a single row with record number 0.
    """
    store = TableStore.scratch(spark, "valid_events")
    load.load_valid_events(read_table(spark, data_dir, "audit_files"), store)
    return store["quarantine"].select("file_id", "record_no", "failed")


def audit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session with its identity.

    Sessions are keyed by identity ARN and session creation time. Log records can conflict, so each session and
    identity takes its attributes from its first record.
    """
    return investigation.summarize_sessions(_read_records(spark, data_dir))


def audit_event_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resources referenced by each record, with their types.

    One row per reference. Logs don't include resource types, so they are inferred from the request's keys. The
    first reference to a resource name determines its type for all later references.
    """
    return investigation.get_event_resources(
        with_resource_refs(_read_records(spark, data_dir))
    )


def audit_resource_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all paths from an account through an identity, session and event to a resource.

    Shows who performed each operation. One row per event and resource; events without a session are excluded.
    """
    return investigation.find_resource_paths(_load_graph(spark, data_dir))


def audit_events_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session events per account in February 2017.

    Each event is counted once and attributed to the account of its session's identity, which may differ from the
    account in the event's own record.
    """
    graph = investigation.build_activity_graph(_read_records(spark, data_dir))
    return investigation.count_events_per_account(
        graph, start="2017-02-01", end="2017-03-01"
    )


def audit_mfa_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's activity without multi-factor authentication.

    One row per account and resource type accessed in non-MFA sessions, along with the account's session counts.
    An account with no such access has a single row with a null resource type.
    """
    return investigation.summarize_mfa_exposure(_load_graph(spark, data_dir))


def audit_threat_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts accessed from IP addresses listed in current threat reports.

    One row per account and source IP that matches an active IPv4 indicator, with the event count and the first and
    last event times.
    """
    ip_indicators = get_active_ipv4_indicators(
        read_table(spark, data_dir, "intel_files")
    )
    return investigation.find_threat_matches(
        _read_records(spark, data_dir), ip_indicators
    )


def audit_no_mfa_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resource access paths for non-MFA sessions, with event name, time and source IP.

    A stolen password is enough to open such a session, so these paths should be reviewed first. One row per event
    and resource.
    """
    graph = investigation.build_activity_graph(
        with_resource_refs(_read_records(spark, data_dir)), "event_name", "source_ip"
    )
    return investigation.find_paths_without_mfa(graph)
