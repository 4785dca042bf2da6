"""Security investigation queries over audit records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    countDistinct,
    expr,
    lit,
    min_by,
    struct,
)

from hopweave.domains.audit import records as audit
from hopweave.functions.elements import format_path
from hopweave.functions.times import in_time_range
from hopweave.graph.match import Match
from hopweave.graph.model import PropertyGraph
from hopweave.operators.joins import skew_join, with_counts
from hopweave.plans.staging import checkpoint, stage


def build_activity_graph(records: DataFrame, *extra_event_cols: str) -> PropertyGraph:
    """Build the Account > Identity > Session > Event graph from the first occurrence of each entity.

    Records are staged eagerly so the logs are parsed only once. If they come from `with_resource_refs`, events
    also link to Resource vertices. `extra_event_cols` lists additional columns to keep on events.
    """
    columns = [
        "account_id",
        "identity_id",
        "session_id",
        "mfa_authenticated",
        "event_id",
        "event_time",
        "namings",
    ]
    available_cols = [
        name for name in (*columns, *extra_event_cols) if name in records.columns
    ]
    records = stage(records.select(*audit.RECORD_ORDER, *available_cols))
    events = audit.get_first_occurrences(
        records, "event_id", "session_id", "event_time", *extra_event_cols
    )
    sessions = audit.get_first_occurrences(
        records, "session_id", "identity_id", "mfa_authenticated"
    )
    graph = (
        PropertyGraph()
        .add_vertices("Account", audit.accounts(records), "account_id")
        .add_vertices(
            "Identity",
            audit.get_first_occurrences(records, "identity_id", "account_id"),
            "identity_id",
        )
        .add_vertices("Session", sessions, "session_id")
        .add_vertices("Event", events, "event_id")
        .add_foreign_key("HasIdentity", ("Account", "id"), ("Identity", "account_id"))
        .add_foreign_key("HasSession", ("Identity", "id"), ("Session", "identity_id"))
        .add_foreign_key("RecordsEvent", ("Session", "id"), ("Event", "session_id"))
    )
    if "namings" in records.columns:
        resource_edges = audit.get_first_occurrences(
            records, "event_id", "namings"
        ).selectExpr(
            "event_id", "explode(array_distinct(namings.resource_name)) AS name"
        )
        graph.add_vertices(
            "Resource", audit.resources(records).drop("first_naming"), "resource_name"
        )
        graph.add_edges(
            "OperatesOn", resource_edges, ("Event", "event_id"), ("Resource", "name")
        )
    return graph


def _match_sessions(graph: PropertyGraph) -> Match:
    return (
        Match.start(graph, "Account", "account")
        .out("HasIdentity", "identity")
        .out("HasSession", "session")
    )


def find_resource_paths(graph: PropertyGraph) -> DataFrame:
    """Return all paths from an account to a resource."""
    paths = (
        _match_sessions(graph)
        .out("RecordsEvent", "event")
        .out("OperatesOn", "resource")
    )
    return paths.select(
        "event.id AS event_id",
        "resource.id AS resource_name",
        "account.id AS account_id",
        "identity.id AS identity_id",
        "session.id AS session_id",
        "resource.resource_type",
        path=format_path(
            paths.path("account", "identity", "session", "event", "resource")
        ),
    )


def find_paths_without_mfa(graph: PropertyGraph) -> DataFrame:
    """Return all paths to a resource through a non-MFA session, including edge labels.

    Event vertices must have the `event_name` and `source_ip` columns.
    """
    non_mfa_sessions = _match_sessions(graph).where("NOT session.mfa_authenticated")
    paths = non_mfa_sessions.out("RecordsEvent", "event").out("OperatesOn", "resource")
    hops = {
        "HasIdentity": "identity",
        "HasSession": "session",
        "RecordsEvent": "event",
        "OperatesOn": "resource",
    }
    steps = [
        step
        for edge, vertex in hops.items()
        for step in (lit(edge), paths.element_id(vertex))
    ]
    return paths.select(
        "event.id AS event_id",
        "resource.id AS resource_name",
        "account.id AS account_id",
        "session.id AS session_id",
        "resource.resource_type",
        "event.event_name",
        "event.source_ip",
        "event.event_time",
        path=array(paths.element_id("account"), *steps),
    )


def count_events_per_account(graph: PropertyGraph, start: str, end: str) -> DataFrame:
    """Count session events per account from `start` until `end`."""
    sessions = _match_sessions(graph).degree(
        "RecordsEvent",
        "out",
        "events",
        where=in_time_range("other.event_time", start, end),
    )
    totals = sessions.rows.groupBy(expr("account.id AS account_id")).agg(
        F.sum("events").alias("event_count")
    )
    return totals.where("event_count > 0")


def summarize_mfa_exposure(graph: PropertyGraph) -> DataFrame:
    """Count each account's MFA and non-MFA sessions, and its non-MFA accesses by resource type."""
    sessions = _match_sessions(graph)
    account_id = expr("account.id AS account_id")
    session_counts = sessions.rows.groupBy(account_id).agg(
        expr("count_if(session.mfa_authenticated) AS mfa_sessions"),
        expr("count_if(NOT session.mfa_authenticated) AS plain_sessions"),
    )
    accesses = (
        sessions.where("NOT session.mfa_authenticated")
        .out("RecordsEvent", "event")
        .out("OperatesOn", "resource")
    )
    access_counts = accesses.rows.groupBy(account_id, "resource.resource_type").agg(
        count("*").alias("touches"), countDistinct("resource.id").alias("resources")
    )
    accounts = with_counts(
        graph.vertices("Account").selectExpr("id AS account_id"),
        session_counts,
        "account_id",
    )
    return accounts.join(access_counts, "account_id", "left").selectExpr(
        "account_id",
        "resource_type",
        "mfa_sessions",
        "plain_sessions",
        "coalesce(touches, 0) AS touches",
        "coalesce(resources, 0) AS resources",
    )


def summarize_sessions(records: DataFrame) -> DataFrame:
    """Return each session with its record count and identity attributes."""
    session_cols = ["identity_id", "creation_date", "mfa_authenticated"]
    identity_cols = ["identity_type", "principal_id", "user_name", "account_id"]
    records = checkpoint(
        records.select(*audit.RECORD_ORDER, "session_id", *session_cols, *identity_cols)
    )
    sessions = (
        records.where("session_id != ''")
        .groupBy("session_id")
        .agg(
            min_by(struct(*session_cols), struct(*audit.RECORD_ORDER)).alias("first"),
            count("*").alias("records"),
        )
        .select("session_id", "first.*", "records")
    )
    return skew_join(
        sessions, audit.extract_identities(records), "identity_id", "left"
    ).select(*sessions.columns, *identity_cols)


def get_event_resources(records: DataFrame) -> DataFrame:
    """Return each resource reference in the output of `with_resource_refs`, with its resolved resource type.

    `first_sighting` flags the first reference to a resource, which determines its type.
    """
    records = checkpoint(records.select(*audit.RECORD_ORDER, "event_id", "namings"))
    resource_refs = audit.namings(records)
    return skew_join(resource_refs, audit.resources(records), "resource_name").select(
        *resource_refs.columns,
        (struct(*audit.RESOURCE_REF_ORDER) == col("first_naming")).alias(
            "first_sighting"
        ),
        "resource_type",
        "resource_id",
    )


def find_threat_matches(records: DataFrame, ip_indicators: DataFrame) -> DataFrame:
    """Summarize activity per account and source IP for the addresses in `ip_indicators` (`indicator`, `pulses`)."""
    events = audit.get_first_occurrences(
        records, "event_id", "account_id", "source_ip", "event_time"
    )
    activity = (
        events.where("source_ip != ''")
        .groupBy("account_id", "source_ip")
        .agg(
            count("*").alias("events"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    return skew_join(activity, ip_indicators, expr("source_ip = indicator")).drop(
        "indicator"
    )
