"""Parse audit log files (`file_id`, `body`) into flat records and extract the entities they reference.

Logs contain duplicate and conflicting records, so each entity takes its attributes from its first occurrence.
Missing IDs are represented as empty strings.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from hopweave.domains.audit.request_types import REQUEST_NAME_EXPR, REQUEST_TYPE_EXPR
from hopweave.functions.columns import evaluate_once
from hopweave.functions.nested import explode_with_position, with_parsed_json
from hopweave.functions.text import content_hash
from hopweave.functions.times import parse_zulu_timestamp
from hopweave.operators.dedup import first_per_key, union_all
from hopweave.operators.joins import skew_join
from hopweave.sources.files import with_file_ids
from hopweave.sources.json_lists import read_json_lists

RECORD_ORDER = ["file_id", "record_no"]
RESOURCE_REF_ORDER = [*RECORD_ORDER, "naming_no"]

_RECORD_SCHEMA = """struct<
    eventID: string, eventTime: string, eventSource: string, eventName: string,
    sourceIPAddress: string, userAgent: string,
    userIdentity: struct<
        type: string, principalId: string, arn: string, accountId: string, userName: string,
        sessionContext: struct<
            attributes: struct<creationDate: string, mfaAuthenticated: string>, sessionIssuer: string>>,
    requestParameters: string, responseElements: string>"""
_RESPONSE_SCHEMA = """struct<instancesSet: struct<items: array<struct<
    instanceId: string, previousState: struct<name: string>, currentState: struct<name: string>>>>>"""

# Output columns computed as plain SQL expressions over a record's fields.
_COLUMN_EXPRS = {
    "event_id": "coalesce(eventID, '')",
    "event_time_text": "eventTime",
    "event_source": "coalesce(eventSource, '')",
    "event_name": "coalesce(eventName, '')",
    "source_ip": "coalesce(sourceIPAddress, '')",
    "user_agent": "coalesce(userAgent, '')",
    "request_params": "if(startswith(requestParameters, '{'), requestParameters, '{}')",
    "response_params": "if(startswith(responseElements, '{'), responseElements, '{}')",
    "account_id": "coalesce(userIdentity.accountId, '')",
    "identity_id": "coalesce(userIdentity.arn, '')",
    "identity_type": "coalesce(userIdentity.type, '')",
    "principal_id": "coalesce(userIdentity.principalId, '')",
    "user_name": "coalesce(userIdentity.userName, '')",
    "session_id": "if(creationDate != '', coalesce(userIdentity.arn, '') || '_' || creationDate, '')",
    "mfa_authenticated": "coalesce(lower(mfaAuthenticated) = 'true', false)",
    "session_issuer": "userIdentity.sessionContext.sessionIssuer",
}


def parse_log_entries(files: DataFrame) -> DataFrame:
    """Return one flat row per record, plus a row with `record_no` 0 for each file without a valid `Records` array."""
    logs = with_parsed_json(files, "body", f"struct<Records: array<{_RECORD_SCHEMA}>>")
    record_arrays = logs.selectExpr(
        "file_id",
        "document.Records IS NULL AS unreadable",
        "document.Records AS records",
    )
    entries = record_arrays.selectExpr(
        "file_id", "unreadable", "posexplode_outer(records) AS (position, record)"
    )
    filtered_entries = entries.where("unreadable OR record IS NOT NULL")
    return _flatten_entries(
        filtered_entries.selectExpr(
            "file_id", "coalesce(position + 1, 0) AS record_no", "record"
        )
    )


def read_log_folder(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read JSON log files of any size under `path`.

    Return the entries, in the same format as `parse_log_entries`, and each file's `file_id` and `file_name`.
    """
    json_lists = read_json_lists(spark, path, "Records")
    files = with_file_ids(json_lists.files)
    records = with_parsed_json(
        skew_join(json_lists.entries, files, "file_name"),
        "entry",
        _RECORD_SCHEMA,
        "record",
    )
    unreadable = files.where("NOT readable").selectExpr("file_id", "0L AS record_no")
    return (
        _flatten_entries(union_all([records.where("record IS NOT NULL"), unreadable])),
        files,
    )


def _flatten_entries(entries: DataFrame) -> DataFrame:
    flattened = entries.selectExpr(
        *RECORD_ORDER, "record.*", "record.userIdentity.sessionContext.attributes.*"
    )
    columns = {
        **{name: expr(sql) for name, sql in _COLUMN_EXPRS.items()},
        "event_time": parse_zulu_timestamp("eventTime"),
        "creation_date": parse_zulu_timestamp("creationDate"),
    }
    return flattened.withColumns(columns).select(*RECORD_ORDER, *columns)


def parse_log_records(files: DataFrame) -> DataFrame:
    """Return one flat row per record, skipping unreadable files."""
    return parse_log_entries(files).where("record_no > 0")


def with_resource_refs(records: DataFrame) -> DataFrame:
    """Add `namings`, an array of resource references: the instances in the response, then the request's target."""
    response_refs = """transform(response.instancesSet.items, item -> struct(
        item.instanceId AS resource_name, 'EC2Instance' AS named_type,
        coalesce(item.previousState.name, '') AS pre_state, coalesce(item.currentState.name, '') AS post_state))"""
    request_ref = f"""struct(
        {REQUEST_NAME_EXPR} AS resource_name, {REQUEST_TYPE_EXPR} AS named_type, '' AS pre_state, '' AS post_state)"""
    candidate_refs = f"coalesce({response_refs}, array()) || array({request_ref})"
    valid_refs = f"filter({candidate_refs}, naming -> naming.resource_name != '' AND naming.named_type IS NOT NULL)"
    parsed = with_parsed_json(records, "response_params", _RESPONSE_SCHEMA, "response")
    parsed = parsed.withColumn(
        "request", evaluate_once("from_json(request_params, 'map<string, string>')")
    )
    return parsed.withColumn("namings", expr(valid_refs)).drop("request", "response")


def get_first_occurrences(records: DataFrame, key: str, *attributes: str) -> DataFrame:
    """Return one row per non-empty `key` value, with the attributes from its first record."""
    occurrences = records.where(f"{key} != ''").select(key, *attributes, *RECORD_ORDER)
    return first_per_key(occurrences, [key], RECORD_ORDER).drop(*RECORD_ORDER)


def accounts(records: DataFrame) -> DataFrame:
    return records.where("account_id != ''").select("account_id").distinct()


def extract_identities(records: DataFrame) -> DataFrame:
    return get_first_occurrences(
        records,
        "identity_id",
        "identity_type",
        "principal_id",
        "user_name",
        "account_id",
    )


def namings(records: DataFrame) -> DataFrame:
    """Explode the output of `with_resource_refs` into one row per resource reference, including duplicates."""
    exploded = explode_with_position(
        records.select(*RECORD_ORDER, "event_id", "namings"),
        "namings",
        "naming",
        "naming_no",
    )
    return exploded.select(*RESOURCE_REF_ORDER, "event_id", "naming.*")


def resources(records: DataFrame) -> DataFrame:
    """Return one row per resource name, with its type and the position of its first reference (`first_naming`).

    `resource_id` is a hash of the name, so it is stable across runs.
    """
    resource_refs = namings(records).select(
        "resource_name",
        expr("named_type AS resource_type"),
        struct(*RESOURCE_REF_ORDER).alias("first_naming"),
    )
    return first_per_key(resource_refs, ["resource_name"], ["first_naming"]).withColumn(
        "resource_id", resource_id()
    )


def resource_id() -> Column:
    return content_hash("resource_name")
