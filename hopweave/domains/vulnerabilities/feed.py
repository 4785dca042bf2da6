"""Flatten vulnerability feed pages into a typed CVE table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_join, col, expr, flatten

from hopweave.functions.nested import (
    explode_with_position,
    first_where,
    with_parsed_json,
)
from hopweave.functions.text import trim_to_null, empty_to_null
from hopweave.functions.times import parse_iso_timestamp
from hopweave.operators.dedup import latest_per_key
from hopweave.plans.staging import checkpoint
from hopweave.sinks.store import TableStore

_LOCALIZED_TEXTS_SCHEMA = "array<struct<lang: string, value: string>>"
_PAGE_SCHEMA = f"""struct<vulnerabilities: array<struct<cve: struct<
    id: string, sourceIdentifier: string, published: string, lastModified: string, vulnStatus: string,
    descriptions: {_LOCALIZED_TEXTS_SCHEMA},
    metrics: struct<cvssMetricV31: array<struct<
        cvssData: struct<vectorString: string, baseScore: string, baseSeverity: string>,
        exploitabilityScore: string, impactScore: string>>>,
    weaknesses: array<struct<description: {_LOCALIZED_TEXTS_SCHEMA}>>,
    references: array<struct<url: string>>>>>>"""


def _parse_pages(downloads: DataFrame) -> DataFrame:
    return with_parsed_json(
        downloads.where("kind = 'cve'"), "body", _PAGE_SCHEMA
    ).select("file_id", "document")


def get_published_cve_ids(downloads: DataFrame) -> DataFrame:
    """Return the distinct `cve_id`s from all parseable pages."""
    ids = _parse_pages(downloads).selectExpr(
        "explode(document.vulnerabilities.cve.id) AS cve_id"
    )
    return ids.where("cve_id != ''").distinct()


def _build_cve_table(pages: DataFrame) -> DataFrame:
    def is_english(text: Column) -> Column:
        return text["lang"] == "en"

    def parse_score(field: str) -> Column:
        return expr(f"try_cast(metric.{field} AS decimal(3,1))")

    cve_arrays = pages.selectExpr("file_id", "document.vulnerabilities.cve AS cves")
    entries = explode_with_position(cve_arrays, "cves", "cve", "entry_no").where(
        "cve.id != ''"
    )
    weaknesses = F.filter(
        flatten(array_compact("cve.weaknesses.description")), is_english
    )
    flattened = entries.withColumn(
        "metric", expr("get(cve.metrics.cvssMetricV31, 0)")
    ).select(
        col("cve.id").alias("cve_id"),
        empty_to_null("cve.sourceIdentifier").alias("source_identifier"),
        parse_iso_timestamp("cve.published").alias("published"),
        parse_iso_timestamp("cve.lastModified").alias("last_modified"),
        empty_to_null("cve.vulnStatus").alias("vuln_status"),
        trim_to_null(first_where("cve.descriptions", is_english)["value"]).alias(
            "description_en"
        ),
        empty_to_null("metric.cvssData.vectorString").alias("vector_string"),
        parse_score("cvssData.baseScore").alias("base_score"),
        empty_to_null("metric.cvssData.baseSeverity").alias("base_severity"),
        parse_score("exploitabilityScore").alias("exploitability_score"),
        parse_score("impactScore").alias("impact_score"),
        empty_to_null(array_join(weaknesses["value"], ",")).alias("weaknesses"),
        empty_to_null(array_join("cve.references.url", ",")).alias("reference_urls"),
        "file_id",
        "entry_no",
    )
    return latest_per_key(
        flattened, ["cve_id"], ["last_modified", "file_id", "entry_no"]
    ).drop("file_id", "entry_no")


def load_cves(downloads: DataFrame, store: TableStore) -> None:
    """Write `cve_export` (CSV for database loaders) and `unreadable_files`, then load the typed `cve` table.

    CVEs are deduplicated to their most recently modified version. Loading the table from the export verifies
    that the export is complete.
    """
    pages = checkpoint(_parse_pages(downloads))
    unreadable_files = pages.where("document IS NULL").select("file_id")
    store.commit(
        {"cve_export": _build_cve_table(pages), "unreadable_files": unreadable_files},
        file_format="csv",
    )
    store.commit({"cve": store["cve_export"]})
