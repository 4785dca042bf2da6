"""Parse and validate pulse documents from the downloads (`file_id`, `kind`, `subject`, `fetched_at`, `body`)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from hopweave.functions.columns import ColumnOrName
from hopweave.functions.nested import explode_with_position, with_parsed_json
from hopweave.functions.times import parse_iso_timestamp
from hopweave.operators.dedup import latest_per_key
from hopweave.sinks.store import TableStore

PULSE_FIELDS = [
    "name",
    "description",
    "tlp",
    "is_public",
    "adversary",
    "created",
    "modified",
    "author_name",
    "revision",
]
TEXT_LISTS = [
    "tags",
    "targeted_countries",
    "malware_families",
    "attack_ids",
    "references",
    "industries",
]
LISTS = [*TEXT_LISTS, "groups"]

_PULSE_SCHEMA = f"""struct<
    id: string, name: string, description: string, tlp: string, public: string, adversary: string,
    created: string, modified: string, author_name: string, revision: string,
    indicators: array<struct<
        id: string, indicator: string, type: string, title: string,
        created: string, expiration: string, is_active: string, role: string>>,
    {", ".join(f"{name}: array<string>" for name in LISTS)}>"""

_IS_VALID = """document.id IS NOT NULL AND document.name IS NOT NULL AND try_cast(document.public AS bigint) IS NOT NULL
    AND forall(
        coalesce(document.indicators, array()),
        entry -> try_cast(entry.id AS bigint) IS NOT NULL AND entry.indicator IS NOT NULL AND entry.type IS NOT NULL)"""


def parse_flag(column: str) -> Column:
    """Parse a 0/1 string column as a boolean, returning null for non-integer values."""
    return expr(f"try_cast({column} AS bigint) != 0")


def parse_pulse_files(downloads: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse each pulse file into a typed row. `good` is true if it parses and has all required fields."""
    return with_parsed_json(
        downloads.where("kind = 'pulse'"), "body", _PULSE_SCHEMA
    ).select(
        "file_id",
        *passthrough_columns,
        expr("document IS NOT NULL AS readable"),
        expr(f"{_IS_VALID} AS good"),
        expr("document.id AS pulse_id"),
        parse_flag("document.public").alias("is_public"),
        parse_iso_timestamp("document.created").alias("created"),
        parse_iso_timestamp("document.modified").alias("modified"),
        expr("try_cast(document.revision AS int) AS revision"),
        expr(
            "transform(document.groups, number -> string(try_cast(number AS bigint))) AS groups"
        ),
        *[
            f"document.{name}"
            for name in (
                "name",
                "description",
                "tlp",
                "adversary",
                "author_name",
                "indicators",
            )
        ],
        *[f"document.{name}" for name in TEXT_LISTS],
    )


def get_valid_pulses(downloads: DataFrame) -> DataFrame:
    """Return all valid pulse files, including old revisions."""
    return parse_pulse_files(downloads).where("good")


def get_latest_pulses(pulses: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return `pulse_id`, `file_id` and the given columns from the latest file for each of the valid `pulses`."""
    return latest_per_key(
        pulses.select("pulse_id", "file_id", *columns), ["pulse_id"], ["file_id"]
    )


def explode_indicators(pulses: DataFrame, *columns: str) -> DataFrame:
    """Explode `indicators` into one typed row per entry, with `entry_no` and the given pulse columns."""
    return explode_with_position(
        pulses.select(*columns, "indicators"), "indicators", "entry", "entry_no"
    ).select(
        *columns,
        "entry_no",
        expr("try_cast(entry.id AS bigint) AS indicator_id"),
        "entry.indicator",
        "entry.type",
        "entry.title",
        "entry.role",
        parse_iso_timestamp("entry.created").alias("created"),
        parse_iso_timestamp("entry.expiration").alias("expiration"),
        coalesce(parse_flag("entry.is_active"), lit(False)).alias("is_active"),
    )


def get_new_downloads(
    downloads: DataFrame, store: TableStore, mark_name: str
) -> tuple[DataFrame, dict[str, int]]:
    """Return the downloads past the store's high-water mark, and the new mark to commit with the resulting writes."""
    last_file_id = store.mark(mark_name)
    new_downloads = (
        downloads
        if last_file_id is None
        else downloads.where(col("file_id") > last_file_id)
    )
    max_file_id = new_downloads.agg(F.max("file_id")).first()[0]
    return new_downloads, {} if max_file_id is None else {mark_name: max_file_id}
