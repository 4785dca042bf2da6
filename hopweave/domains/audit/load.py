"""Jobs that load audit logs into tables."""

from pyspark.sql import DataFrame

from hopweave.domains.audit import records as audit
from hopweave.plans.staging import stage
from hopweave.sinks.store import TableStore
from hopweave.sinks.validation import required, validate

EVENT_COLUMNS = [
    "event_id",
    "event_time",
    "event_source",
    "event_name",
    "source_ip",
    "user_agent",
    "request_params",
    "response_params",
    "identity_id",
    "session_id",
    "account_id",
]
REQUIRED_COLUMNS = [
    "event_id",
    "event_time",
    "event_source",
    "event_name",
    "identity_id",
    "account_id",
]


def load_logs(files: DataFrame, store: TableStore) -> None:
    """Overwrite the store's event table, its five entity and link tables, and `unreadable_files`.

    The event table keeps every record; the entity and link tables are deduplicated.
    """
    _write_audit_tables(audit.parse_log_entries(files), files, store)


def load_log_folder(path: str, store: TableStore) -> None:
    """Like `load_logs`, but read the JSON files under `path`, which may be far larger than a task's memory."""
    _write_audit_tables(*audit.read_log_folder(store.spark, path), store)


def _write_audit_tables(
    entries: DataFrame, files: DataFrame, store: TableStore
) -> None:
    entries = stage(audit.with_resource_refs(entries))
    records = entries.where("record_no > 0")
    session_attributes = [
        "identity_id",
        "creation_date",
        "mfa_authenticated",
        "session_issuer",
    ]
    resource_refs = (
        audit.namings(records)
        .where("event_id != ''")
        .withColumn("resource_id", audit.resource_id())
    )
    unreadable = entries.where("record_no = 0").select("file_id")
    store.commit(
        {
            "event": records.select(*EVENT_COLUMNS),
            "account": audit.accounts(records),
            "identity": audit.extract_identities(records),
            "session": audit.get_first_occurrences(
                records, "session_id", *session_attributes
            ),
            "resource": audit.resources(records).select(
                "resource_id", "resource_name", "resource_type"
            ),
            "event_resource": resource_refs.select(
                "event_id", "resource_id", "pre_state", "post_state"
            ).distinct(),
            "unreadable_files": files.select("file_id", "file_name").join(
                unreadable, "file_id", "left_semi"
            ),
        }
    )


def load_valid_events(files: DataFrame, store: TableStore) -> None:
    """Write events with all required fields to `event`, and the rest to `quarantine` with failure reasons."""
    entries = stage(
        audit.parse_log_entries(files).select(
            *audit.RECORD_ORDER, *EVENT_COLUMNS, "event_time_text"
        )
    )
    accepted, rejected = validate(
        entries.where("record_no > 0"),
        {name: required(name) for name in REQUIRED_COLUMNS},
    )
    unreadable = entries.where("record_no = 0").selectExpr("*", "'file' AS failed")
    store.commit(
        {
            "event": accepted.drop("event_time_text"),
            "quarantine": rejected.unionByName(unreadable),
        }
    )
