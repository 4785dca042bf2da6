"""Supply-chain and release reports over `packages`."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.domains.packages import dependencies, releases
from hopweave.sources.files import read_table


def service_dependency_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every dependency path from each service, up to ten hops.

    Forms a service's software bill of materials. One row per path with no repeated edges.
    """
    return dependencies.find_service_paths(
        read_table(spark, data_dir, "packages"), max_hops=10
    )


def service_vulnerability_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services within ten hops of a vulnerability of severity above five.

    One row per service and vulnerable package, with a shortest path showing how it is introduced.
    """
    return dependencies.find_vulnerability_exposure(
        read_table(spark, data_dir, "packages"), severity_above=5, max_hops=10
    )


def service_maintainer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services within ten hops of a package whose maintainer also maintains a vulnerable one.

    A maintainer's other packages are a risk indicator for this one. One row per service, package and maintainer.
    """
    return dependencies.find_maintainer_exposure(
        read_table(spark, data_dir, "packages"), max_hops=10
    )


def package_dependents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each package's dependents within six hops.

    Shows the impact of a breaking change. One row per package; each dependent is counted once.
    """
    return dependencies.dependents(read_table(spark, data_dir, "packages"), max_hops=6)


def package_download_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the weekly downloads of each package's direct and transitive dependents.

    Shows how far a compromised release would propagate, even from a package with few downloads of its own.
    """
    return dependencies.compute_download_impact(read_table(spark, data_dir, "packages"))


def package_dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find circular dependencies of any length.

    Mutually dependent artifacts must be built and released together. One row per artifact, with its strongly
    connected component; an artifact that isn't on a cycle forms its own component.
    """
    return dependencies.find_dependency_cycles(read_table(spark, data_dir, "packages"))


def package_shortest_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest cycle length for each package on a dependency cycle.

    Shows where to break cycles: a package leaves its component once its `circular_dependencies` are removed.
    """
    return dependencies.find_shortest_cycles(read_table(spark, data_dir, "packages"))


def package_build_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a build order for all artifacts, in as few waves as possible.

    Artifacts in a wave depend only on earlier waves and their own cycle, so they can be built in parallel.
    """
    return dependencies.assign_build_waves(read_table(spark, data_dir, "packages"))


def package_rebuild_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan which artifacts to rebuild, and in what order, after fixing vulnerabilities of severity nine or ten.

    One row per vulnerable package and per dependent at any depth. Building in wave order rebuilds each only once.
    """
    return dependencies.plan_rebuild(
        read_table(spark, data_dir, "packages"), least_severity=9
    )


def service_critical_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every dependency path of up to six hops from a service to a vulnerability of severity nine or ten.

    Remediation must remove every path, so each is listed with the direct dependency that introduces it.
    """
    return dependencies.find_paths_to_vulnerabilities(
        read_table(spark, data_dir, "packages"), least_severity=9, max_hops=6
    )


def package_lineage_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every artifact's paths to its dependencies and dependents, up to six hops.

    Shows how a vulnerability reaches an artifact and propagates downstream. One row per direction and simple
    path.
    """
    return dependencies.trace_full_lineage(
        read_table(spark, data_dir, "packages"), max_hops=6
    )


def build_failure_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failed builds within six hops upstream of each failing artifact.

    Identifies likely root causes. One row per failing artifact and failed build of a dependency, with the number of
    paths between them.
    """
    return releases.trace_failure_lineage(
        read_table(spark, data_dir, "packages"), max_hops=6
    )


def package_release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each artifact's builds and deployments in chronological order.

    One numbered row per step, with the previous step's status. Steps with a null timestamp sort last.
    """
    return releases.get_release_history(read_table(spark, data_dir, "packages"))
