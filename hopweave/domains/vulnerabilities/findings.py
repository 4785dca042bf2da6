"""Scanner findings joined to the cloud inventory. Reports take the output of `enrich_findings_with_location`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, desc

from hopweave.functions.times import timestamp_literal
from hopweave.graph.match import Match
from hopweave.graph.model import PropertyGraph
from hopweave.operators.joins import semi_join, skew_join, with_counts
from hopweave.operators.ranking import top_k
from hopweave.plans.staging import checkpoint


def get_machine_locations(inventory: PropertyGraph) -> DataFrame:
    """Return each machine's `vm_instance_id`, `availability_zone` and nullable `subnet_id`."""
    interfaces = Match.start(inventory, "VMInstance", "vm").into(
        "ATTACHED_TO", "nic", optional=True
    )
    return interfaces.into("HOSTS_INTERFACE", "subnet", optional=True).select(
        "vm.id AS vm_instance_id", "vm.availability_zone", "subnet.id AS subnet_id"
    )


def enrich_findings_with_location(
    findings: DataFrame, cves: DataFrame, machines: DataFrame
) -> DataFrame:
    """Filter findings to published CVEs on known machines and add each machine's location."""
    published = semi_join(findings.withColumnRenamed("cve", "cve_id"), "cve_id", cves)
    return skew_join(published, machines, "vm_instance_id")


def get_affected_machines(findings: DataFrame) -> DataFrame:
    """Return the finding count and latest observation time for each CVE and machine."""
    return findings.groupBy(
        "cve_id", "vm_instance_id", "subnet_id", "availability_zone"
    ).agg(
        count("*").alias("findings"),
        F.max("last_observed_at").alias("last_observed_at"),
    )


def _filter_recent_subnet_findings(findings: DataFrame, after: str) -> DataFrame:
    return findings.where(col("last_observed_at") > timestamp_literal(after)).where(
        "subnet_id IS NOT NULL"
    )


def filter_findings_by_severity(
    findings: DataFrame, after: str, severities: Sequence[str]
) -> DataFrame:
    """Return recent findings with the given severities, excluding machines without a subnet."""
    filtered = _filter_recent_subnet_findings(findings, after).where(
        col("severity").isin(*severities)
    )
    return filtered.select(
        "finding_id",
        "subnet_id",
        "vm_instance_id",
        "availability_zone",
        "severity",
        "cve_id",
        "last_observed_at",
    )


def subnet_exposure(findings: DataFrame, after: str, k: int) -> DataFrame:
    """Return the top `k` (subnet, CVE) pairs by number of machines with recent findings."""
    grouped = _filter_recent_subnet_findings(findings, after).groupBy(
        "subnet_id", "cve_id"
    )
    affected_counts = grouped.agg(
        countDistinct("vm_instance_id").alias("affected_instances")
    )
    ranked = top_k(
        affected_counts, k, [desc("affected_instances"), "subnet_id", "cve_id"]
    )
    return ranked.select("subnet_id", "cve_id", "place", "affected_instances")


def count_critical_machines_by_zone(findings: DataFrame) -> DataFrame:
    """Count the machines with a critical finding in each availability zone."""
    critical = findings.where("severity = 'CRITICAL'")
    return critical.groupBy("availability_zone").agg(
        countDistinct("vm_instance_id").alias("critical_count")
    )


def compute_neighbour_risk(
    findings: DataFrame, machines: DataFrame, after: str
) -> DataFrame:
    """For each machine, aggregate the recent findings on the other machines in its subnet.

    To avoid a self-join, each metric is the subnet total minus the machine's own contribution. For distinct
    CVEs, that contribution is the number of CVEs unique to the machine within its subnet.
    """
    counts = checkpoint(
        _filter_recent_subnet_findings(findings, after)
        .groupBy("subnet_id", "vm_instance_id", "cve_id")
        .count()
    )
    per_machine = counts.groupBy("subnet_id", "vm_instance_id").agg(
        F.sum("count").alias("own_findings")
    )
    per_cve = counts.groupBy("subnet_id", "cve_id").agg(
        count("*").alias("machines"), F.min("vm_instance_id").alias("vm_instance_id")
    )
    exclusive_cves = (
        per_cve.where("machines = 1")
        .groupBy("vm_instance_id")
        .agg(count("*").alias("sole_cves"))
    )
    subnet_totals = (
        per_machine.groupBy("subnet_id")
        .agg(count("*").alias("affected"), F.sum("own_findings").alias("findings"))
        .join(per_cve.groupBy("subnet_id").agg(count("*").alias("cves")), "subnet_id")
    )
    own_counts = with_counts(
        per_machine.drop("subnet_id"), exclusive_cves, "vm_instance_id"
    )
    peer_risk = skew_join(
        with_counts(machines, own_counts, "vm_instance_id"), subnet_totals, "subnet_id"
    ).selectExpr(
        "vm_instance_id",
        "subnet_id",
        "affected - if(own_findings > 0, 1, 0) AS risky_peers",
        "findings - own_findings AS peer_findings",
        "cves - sole_cves AS peer_cves",
    )
    return peer_risk.where("risky_peers > 0")
