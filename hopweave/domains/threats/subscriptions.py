"""Sync a local pulse store from a log of subscribe and unsubscribe events.

The high-water mark tracks download order rather than event time, and the latest event is kept per pulse or author.
Late-arriving events are therefore still processed, but only take effect if they have the latest event time.

The store consists of catalog tables, and each run rewrites only the affected partitions. Every step is idempotent
and the high-water mark is saved last, so an interrupted run can be safely retried.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest

from hopweave.domains.threats.documents import PULSE_FIELDS, get_valid_pulses
from hopweave.functions.nested import with_parsed_json
from hopweave.functions.times import parse_iso_timestamp
from hopweave.operators.dedup import latest_per_key, union_all
from hopweave.operators.joins import semi_join, skew_join
from hopweave.plans.staging import stage
from hopweave.sinks.catalog import create_namespace, create_table, insert
from hopweave.sinks.keyed import KeyedTable

_OBJECT_KEY_COLUMNS = ["object_type", "object_key"]
# Maps each event object type to its join key expression on the pulse table.
_PULSE_KEYS = {"pulse": "pulse_id", "user": "lower(author_name)"}
_EVENT_SCHEMA = (
    "struct<action: string, object_type: string, object_id: string, created: string>"
)

_IGNORE_REASON_SQL = """CASE
    WHEN NOT readable THEN 'unreadable'
    WHEN action IS NULL OR action NOT IN ('subscribe', 'unsubscribe') THEN 'unknown_action'
    WHEN object_type IS NULL OR object_type NOT IN ('pulse', 'user') THEN 'unknown_object_type'
    WHEN object_id IS NULL OR created IS NULL THEN 'incomplete'
END"""


def sync_subscriptions(
    downloads: DataFrame, namespace: str, parts: int | None = None
) -> None:
    """Apply the pulses and events downloaded since the last run to the tables in `namespace`.

    `pulse` holds every known pulse with its `stored` flag, and `ignored_events` records invalid events. The first
    run creates the tables, with `parts` partitions each.
    """
    spark = downloads.sparkSession
    high_water_mark_table = f"{namespace}.synced"
    create_namespace(spark, namespace)
    create_table(spark, high_water_mark_table, "file_id bigint")
    high_water_mark = (
        spark.table(high_water_mark_table).agg(F.max("file_id")).first()[0]
    )
    max_file_id = downloads.agg(F.max("file_id")).first()[0]
    new_downloads = downloads.where(col("file_id") <= max_file_id).where(
        "true" if high_water_mark is None else f"file_id > {high_water_mark}"
    )

    def ensure_table(
        name: str, template_df: DataFrame, key_columns: list[str]
    ) -> KeyedTable:
        return KeyedTable.ensure(
            spark, f"{namespace}.{name}", template_df.schema, key_columns, parts
        )

    events = stage(_parse_events(new_downloads))
    ignored_events = events.where("reason IS NOT NULL").drop("readable")
    new_decisions = _events_to_decisions(events.where("reason IS NULL"))
    ensure_table("ignored_events", ignored_events, ["file_id"]).upsert(ignored_events)
    decisions = ensure_table("decisions", new_decisions, _OBJECT_KEY_COLUMNS)
    affected_keys = stage(new_decisions.select(*_OBJECT_KEY_COLUMNS).distinct())
    decisions.upsert(_merge_decisions(decisions.rows_of(affected_keys), new_decisions))

    incoming_pulses = get_valid_pulses(new_downloads).select(
        "pulse_id", "file_id", *PULSE_FIELDS
    )
    pulses = ensure_table(
        "pulse", _with_decisions(incoming_pulses, decisions.rows()), ["pulse_id"]
    )
    affected_pulses = [
        semi_join(
            pulses.rows(),
            join_key,
            affected_keys.where(col("object_type") == object_type),
            "object_key",
        )
        for object_type, join_key in _PULSE_KEYS.items()
    ]
    changed_pulses = latest_per_key(
        union_all([incoming_pulses, *affected_pulses]).select(*incoming_pulses.columns),
        ["pulse_id"],
        ["file_id"],
    )
    pulses.upsert(_with_decisions(changed_pulses, decisions.rows()))
    if max_file_id != high_water_mark:
        insert(
            spark.sql("SELECT :newest AS file_id", args={"newest": max_file_id}),
            high_water_mark_table,
        )


def read_synced_pulses(spark: SparkSession, namespace: str) -> DataFrame:
    """Return every known pulse with its `stored` flag, `events` count and latest event time (`decided_at`)."""
    return KeyedTable.open(spark, f"{namespace}.pulse").rows()


def _parse_events(downloads: DataFrame) -> DataFrame:
    parsed = with_parsed_json(downloads.where("kind = 'event'"), "body", _EVENT_SCHEMA)
    events = parsed.selectExpr(
        "file_id", "document IS NOT NULL AS readable", "document.*"
    )
    return events.withColumn("created", parse_iso_timestamp("created")).withColumn(
        "reason", expr(_IGNORE_REASON_SQL)
    )


def _events_to_decisions(events: DataFrame) -> DataFrame:
    """Convert each event to a decision row keyed by pulse ID or author. Author events aren't fanned out to pulses."""
    return events.selectExpr(
        "object_type",
        "if(object_type = 'user', lower(object_id), object_id) AS object_key",
        "1L AS events",
        "struct(created, file_id, action) AS latest",
        "file_id AS counted_up_to",
    )


def _merge_decisions(stored: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the event count and latest event per object, skipping events already counted by an interrupted run."""
    joined = skew_join(
        orders,
        stored.selectExpr(*_OBJECT_KEY_COLUMNS, "counted_up_to AS done"),
        _OBJECT_KEY_COLUMNS,
        "left",
    )
    unprocessed = joined.where("done IS NULL OR counted_up_to > done").drop("done")
    return (
        stored.unionByName(unprocessed)
        .groupBy(*_OBJECT_KEY_COLUMNS)
        .agg(
            F.sum("events").alias("events"),
            F.max("latest").alias("latest"),
            F.max("counted_up_to").alias("counted_up_to"),
        )
    )


def _with_decisions(pulses: DataFrame, decisions: DataFrame) -> DataFrame:
    joined = pulses
    for object_type, join_key in _PULSE_KEYS.items():
        decisions_for_type = decisions.where(col("object_type") == object_type).alias(
            f"by_{object_type}"
        )
        joined = skew_join(
            joined,
            decisions_for_type,
            expr(f"{join_key} = by_{object_type}.object_key"),
            "left",
        )
    return joined.withColumn(
        "decision", greatest("by_pulse.latest", "by_user.latest")
    ).selectExpr(
        *pulses.columns,
        "coalesce(decision.action = 'subscribe', true) AS stored",
        "coalesce(by_pulse.events, 0) + coalesce(by_user.events, 0) AS events",
        "decision.created AS decided_at",
    )
