"""Apply edit files that insert or update pulse indicators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr

from hopweave.domains.threats.documents import (
    get_latest_pulses,
    parse_flag,
    get_valid_pulses,
    explode_indicators,
    get_new_downloads,
)
from hopweave.functions.nested import explode_with_position, with_parsed_json
from hopweave.functions.times import parse_iso_timestamp
from hopweave.operators.dedup import latest_per_key
from hopweave.operators.joins import semi_join, skew_join
from hopweave.plans.staging import checkpoint
from hopweave.sinks.store import TableStore

_INDICATOR_KEY = ["pulse_id", "indicator"]
_EDITABLE_FIELDS = ["type", "title", "expiration", "is_active"]
_HIGH_WATER_MARK_KEY = "edited_file_id"
_EDIT_SCHEMA = """struct<indicators: array<struct<
    indicator: string, type: string, title: string, expiration: string, is_active: string>>>"""


def start_from_pulses(downloads: DataFrame, store: TableStore) -> None:
    """Rebuild the `indicator` table from the latest pulse revisions, with no edits applied."""
    pulses = checkpoint(get_latest_pulses(get_valid_pulses(downloads), "indicators"))
    entries = explode_indicators(pulses, "pulse_id").select(
        *_INDICATOR_KEY, *_EDITABLE_FIELDS, "entry_no"
    )
    indicators = latest_per_key(entries, _INDICATOR_KEY, ["entry_no"]).selectExpr(
        *_INDICATOR_KEY, *_EDITABLE_FIELDS, "0L AS edits"
    )
    store.commit(
        {"pulse": pulses.select("pulse_id"), "indicator": indicators},
        marks={_HIGH_WATER_MARK_KEY: None},
    )
    store.drop(["unknown_pulse_edits"])


def apply_edits(downloads: DataFrame, store: TableStore) -> None:
    """Merge edit files downloaded since the last run, routing edits for unknown pulses to `unknown_pulse_edits`."""
    new_downloads, high_water_mark = get_new_downloads(
        downloads, store, _HIGH_WATER_MARK_KEY
    )
    edits = checkpoint(_merge_edits(new_downloads))
    matched_edits = semi_join(edits, "pulse_id", store["pulse"])
    merged = (
        read_edited_indicators(store)
        .alias("old")
        .join(matched_edits.alias("edit"), _INDICATOR_KEY, "right")
    )
    indicators = merged.selectExpr(
        *_INDICATOR_KEY,
        "coalesce(edit.type, old.type) AS type",
        "coalesce(edit.title, if(old.edits IS NULL, '', old.title)) AS title",
        "coalesce(edit.expiration, old.expiration) AS expiration",
        "coalesce(edit.is_active, old.is_active, true) AS is_active",
        "coalesce(old.edits, 0) + coalesce(edit.edits, 0) AS edits",
    )
    unmatched_edits = skew_join(edits, store["pulse"], "pulse_id", "left_anti")
    store.commit(
        append={"indicator": indicators, "unknown_pulse_edits": unmatched_edits},
        marks=high_water_mark,
    )


def read_edited_indicators(store: TableStore) -> DataFrame:
    """Return the latest stored version of each indicator."""
    return store.latest("indicator", _INDICATOR_KEY)


def _merge_edits(downloads: DataFrame) -> DataFrame:
    """Return the latest non-null value of each field per pulse and indicator.

    `is_active` defaults to true when an edit's expiration is later than its fetch time.
    """
    files = with_parsed_json(downloads.where("kind = 'edit'"), "body", _EDIT_SCHEMA)
    indicator_arrays = files.selectExpr(
        "subject AS pulse_id", "file_id", "fetched_at", "document.indicators"
    )
    entries = (
        explode_with_position(indicator_arrays, "indicators", "entry", "entry_no")
        .select("pulse_id", "file_id", "fetched_at", "entry_no", "entry.*")
        .where("indicator IS NOT NULL")
        .withColumn("expiration", parse_iso_timestamp("expiration"))
        .withColumn(
            "is_active",
            coalesce(
                parse_flag("is_active"), expr("if(expiration > fetched_at, true, NULL)")
            ),
        )
    )
    latest_value_exprs = [
        expr(
            f"max_by({name}, struct(file_id, entry_no)) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        )
        for name in _EDITABLE_FIELDS
    ]
    return entries.groupBy(*_INDICATOR_KEY).agg(
        *latest_value_exprs, count("*").alias("edits")
    )
