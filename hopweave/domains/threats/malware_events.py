"""Convert malware event documents from threat sharing platforms into pulses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_replace

from hopweave.functions.columns import lookup
from hopweave.functions.nested import (
    explode_with_position,
    last_where,
    with_parsed_json,
)
from hopweave.functions.text import substring_after, null_to_empty
from hopweave.operators.joins import skew_join
from hopweave.plans.staging import checkpoint
from hopweave.sinks.store import TableStore

# Maps event attribute types to indicator types.
INDICATOR_TYPES = {
    "md5": "FileHash-MD5",
    "sha1": "FileHash-SHA1",
    "sha256": "FileHash-SHA256",
    "hostname": "hostname",
    "domain": "domain",
    "ip-src": "IPv4",
    "ip-dst": "IPv4",
    "whois-registrant-email": "email",
}
DEFAULT_SHARING_LEVEL = "white"

_DOCUMENT_SCHEMA = """struct<Event: struct<
    info: string,
    Attribute: array<struct<type: string, value: string, to_ids: string, category: string, comment: string>>,
    Tag: array<struct<name: string>>>>"""


def convert_events(downloads: DataFrame, store: TableStore) -> None:
    """Write events to `pulse`, supported detection attributes to `indicator`, and invalid files to `skipped_files`."""
    parsed = with_parsed_json(
        downloads.where("kind = 'malware_event'"), "body", _DOCUMENT_SCHEMA
    )
    files = checkpoint(
        parsed.selectExpr(
            "file_id", "subject", "document IS NULL AS unreadable", "document.Event"
        )
    )
    events = files.where("Event IS NOT NULL").select("file_id", "subject", "Event.*")
    pulses = events.select(
        "file_id",
        col("info").alias("name"),
        coalesce(_extract_tag_value("tlp:"), lit(DEFAULT_SHARING_LEVEL)).alias("tlp"),
        regexp_replace(_extract_tag_value("threat-actor="), r'["\\]', "").alias(
            "adversary"
        ),
        expr(
            "array(subject) || coalesce(filter(Attribute, a -> a.type = 'link').value, array()) AS reference_urls"
        ),
    )
    attributes = explode_with_position(
        events.select("file_id", "Attribute"), "Attribute", "item", "attribute_no"
    )
    indicators = attributes.where("item.to_ids = 'true'").select(
        "file_id",
        "attribute_no",
        col("item.value").alias("indicator"),
        lookup(INDICATOR_TYPES, "item.type").alias("type"),
        null_to_empty("item.category").alias("title"),
        null_to_empty("item.comment").alias("description"),
    )
    skipped_files = files.where("Event IS NULL").selectExpr(
        "file_id", "if(unreadable, 'unreadable', 'no_event') AS reason"
    )
    store.commit(
        {
            "pulse": pulses,
            "indicator": indicators.where("type IS NOT NULL"),
            "skipped_files": skipped_files,
        }
    )


def read_converted_indicators(store: TableStore) -> DataFrame:
    """Return indicators joined to their pulses. A pulse with no indicators gets one row with `attribute_no` 0."""
    pulses = store["pulse"]
    indicators = store["indicator"]
    joined = skew_join(indicators, pulses, "file_id").unionByName(
        pulses.join(indicators.select("file_id").distinct(), "file_id", "left_anti"),
        allowMissingColumns=True,
    )
    return joined.fillna({"attribute_no": 0})


def _extract_tag_value(marker: str) -> Column:
    return substring_after(
        last_where("Tag.name", lambda name: name.contains(marker)), marker
    )
