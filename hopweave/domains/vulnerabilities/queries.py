"""Vulnerability jobs over `intel_files` and the `cloud` folder of `csv_lines`."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.domains.cloud.inventory import build_inventory_graph, read_inventory
from hopweave.domains.vulnerabilities import feed, findings
from hopweave.sinks.store import TableStore
from hopweave.sources.files import read_table


def _load_findings_and_machines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    export = read_inventory(spark, data_dir).filed(
        "Findings", "VMInstances", "NetworkInterfaces", "Subnets"
    )
    machines = findings.get_machine_locations(build_inventory_graph(export.table))
    cves = feed.get_published_cve_ids(read_table(spark, data_dir, "intel_files"))
    return (
        findings.enrich_findings_with_location(
            export.table("Findings"), cves, machines
        ),
        machines,
    )


def _load_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_findings_and_machines(spark, data_dir)[0]


def cve_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vulnerability feed and return the CVE table."""
    store = TableStore.scratch(spark, "cves")
    feed.load_cves(read_table(spark, data_dir, "intel_files"), store)
    return store["cve"]


def cve_severe_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high and critical findings since March 2025, with their subnet."""
    return findings.filter_findings_by_severity(
        _load_findings(spark, data_dir),
        after="2025-03-01",
        severities=["HIGH", "CRITICAL"],
    )


def cve_subnet_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1,000 (subnet, CVE) pairs by number of machines affected since March 2025."""
    return findings.subnet_exposure(
        _load_findings(spark, data_dir), after="2025-03-01", k=1000
    )


def cve_risky_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each machine, aggregate the findings since May 2025 on the other machines in its subnet."""
    return findings.compute_neighbour_risk(
        *_load_findings_and_machines(spark, data_dir), after="2025-05-01"
    )


def cve_critical_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the machines with critical findings per availability zone."""
    return findings.count_critical_machines_by_zone(_load_findings(spark, data_dir))


def cve_affected_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machines affected by each CVE, with their subnet and availability zone."""
    return findings.get_affected_machines(_load_findings(spark, data_dir))
