"""Drug jobs and reports over the `drug` folder of `csv_lines`."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.domains.drugs import reports, views
from hopweave.domains.drugs.tables import DRUG_TABLES, PRODUCT_TABLES
from hopweave.sinks.store import TableStore
from hopweave.sources.csv_exports import CsvExport


def _read_export(spark: SparkSession, data_dir: str) -> CsvExport:
    return CsvExport.read(spark, data_dir, "drug", DRUG_TABLES)


def drug_vocabulary_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and export the vocabularies, and return all their entries.

    Adverse events and diseases are embedded in other tables, so they must be extracted for use in a graph. One row
    per view, code and name or mapped disease.
    """
    store = TableStore.scratch(spark, "drug_vocabularies")
    views.write_vocabularies(
        _read_export(spark, data_dir).filed(*views.VOCABULARY_SOURCES).table, store
    )
    return views.read_vocabulary_entries(store)


def drug_bridge_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge tables between drugs, classes, products and exclusivities, and return all their edges.

    The source join keys (names and compound numbers) are resolved to IDs. One row per edge; duplicates are preserved.
    """
    store = TableStore.scratch(spark, "drug_bridges")
    views.write_bridge_tables(
        _read_export(spark, data_dir).filed(*views.BRIDGE_SOURCES).table, store
    )
    return views.read_bridge_edges(store)


def drug_adverse_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the significant adverse events for each drug.

    One row per report whose likelihood ratio exceeds its threshold, numbered per drug by ascending signal strength.
    """
    return reports.find_adverse_signals(_read_export(spark, data_dir).table)


def drug_class_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate substitutes for each drug.

    A substitute has the same therapeutic class, a different stem, and a product without exclusivity protection. One
    row per ordered pair.
    """
    export = _read_export(spark, data_dir).filed(
        "structures", "struct2atc", *PRODUCT_TABLES
    )
    return reports.find_class_alternatives(export.table)


def drug_mechanism_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug's human mechanism-of-action targets, with its FDA approval and market status.

    One row per activity record marked as a mechanism of action.
    """
    return reports.get_mechanism_targets(
        _read_export(spark, data_dir).table, organism="Homo sapiens", agency="FDA"
    )


def drug_market_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which drugs are FDA-approved and which are marketed in any formulation."""
    return reports.get_market_status(_read_export(spark, data_dir).table, agency="FDA")
