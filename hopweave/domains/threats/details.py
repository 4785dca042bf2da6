"""Parsing and alerts for detail documents, each a threat service's report on an IP address, host, URL or file hash."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    size,
    to_json,
    transform,
    when,
)

from hopweave.functions.columns import ColumnOrName, lookup
from hopweave.functions.nested import flatten, with_parsed_json
from hopweave.functions.text import contains_ignoring_case, empty_to_null
from hopweave.operators.dedup import latest_per_key

# Antivirus engines whose file and URL detections raise an alert, in reporting order.
FILE_ENGINES = ("avg", "clamav", "avast", "microsoft", "symantec", "kaspersky")
URL_ENGINES = ("clamav", "avast")
NETWORK_TYPES = ("IPv4", "hostname", "domain")

_PLUGINS_SCHEMA = (
    "struct<"
    + ", ".join(f"{engine}: struct<detection: string>" for engine in FILE_ENGINES)
    + ">"
)
_EVIDENCE_SCHEMA = f"""struct<
    type: string,
    plugins: {_PLUGINS_SCHEMA},
    validation: array<string>,
    pulse_info: struct<pulses: array<struct<name: string>>>,
    url_list: array<struct<safebrowsing: struct<response_code: string>, matches: map<string, string>>>,
    rules: array<struct<name: string>>>"""
_RAW_LISTS_SCHEMA = f"""struct<
    type: string,
    plugins: {_PLUGINS_SCHEMA},
    validation: array<variant>,
    pulse_info: struct<pulses: array<variant>>,
    url_list: array<variant>,
    rules: array<variant>>"""


def _parse_details(downloads: DataFrame, schema: str) -> DataFrame:
    parsed = with_parsed_json(downloads.where("kind = 'detail'"), "body", schema)
    return parsed.where("document IS NOT NULL").select(
        "file_id", "subject", "document.*"
    )


def flatten_details(downloads: DataFrame) -> DataFrame:
    """Flatten each parseable detail file into one row, serializing arrays as JSON strings."""
    flattened = flatten(_parse_details(downloads, _RAW_LISTS_SCHEMA))
    return flattened.withColumns(
        {
            name: to_json(name)
            for name, dtype in flattened.dtypes
            if dtype.startswith("array")
        }
    )


def infer_hash_type(digest: ColumnOrName) -> Column:
    """Infer the indicator type of a file hash from its length."""
    return coalesce(
        lookup({64: "FileHash-SHA256", 40: "FileHash-SHA1"}, length(digest)),
        lit("FileHash-MD5"),
    )


def get_reputation_alerts(downloads: DataFrame) -> DataFrame:
    """Return the alerts from the latest detail file for each indicator."""
    verdicts = _parse_details(
        downloads.where("subject IS NOT NULL"), _EVIDENCE_SCHEMA
    ).select(
        col("subject").alias("indicator"),
        when(col("type") == "file", infer_hash_type("subject"))
        .otherwise(col("type"))
        .alias("indicator_type"),
        _build_alerts().alias("alerts"),
        "file_id",
    )
    latest = latest_per_key(verdicts, ["indicator"], ["file_id"]).drop("file_id")
    return latest.withColumn("is_malicious", size("alerts") > 0)


def _build_alerts() -> Column:
    def format_alert(source: str, finding: Column) -> Column:
        return concat(lit(f"{source}: "), finding)

    url_scan = expr("get(url_list, 0)")
    rule_name = expr("get(rules, 0).name")
    pulse_alerts = transform(
        "pulse_info.pulses", lambda pulse: format_alert("In pulse", pulse["name"])
    )
    url_alerts = array(
        when(
            url_scan["safebrowsing"]["response_code"].isNotNull(),
            "google_safebrowsing: malicious",
        ),
        *[
            format_alert(engine, empty_to_null(url_scan["matches"][engine]))
            for engine in URL_ENGINES
        ],
    )
    file_alerts = array(
        *[
            format_alert(engine, empty_to_null(f"plugins.{engine}.detection"))
            for engine in FILE_ENGINES
        ],
        when(
            contains_ignoring_case(rule_name, "trojan"),
            format_alert("suricata", rule_name),
        ),
    )
    # A validation entry means that the address or host is allowlisted.
    not_allowlisted = expr("validation IS NULL OR size(validation) = 0")
    alerts = (
        when(col("type").isin(*NETWORK_TYPES) & not_allowlisted, pulse_alerts)
        .when(col("type") == "URL", url_alerts)
        .when(col("type") == "file", file_alerts)
    )
    return array_compact(coalesce(alerts, array()))
