"""Dependency graph and supply-chain risk analysis for services and packages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    element_at,
    expr,
    inline,
    lit,
    reverse,
    size,
    struct,
)

from hopweave.functions.elements import format_path
from hopweave.graph.components import with_component_sizes
from hopweave.graph.condensation import assign_topological_layers
from hopweave.graph.distances import distances_to
from hopweave.graph.model import orient_edges
from hopweave.graph.paths import paths, reach
from hopweave.graph.reach_sets import ReachSets
from hopweave.graph.strong_components import (
    edges_on_cycles,
    strongly_connected_components,
)
from hopweave.operators.joins import semi_join, skew_join, with_counts
from hopweave.plans.staging import checkpoint, stage

_DIRECTIONS = {"dependencies": "out", "dependents": "in"}


def build_dependency_edges(registry: DataFrame) -> DataFrame:
    """Build an edge from each service or package to each distinct dependency that is a registered package."""
    declared_edges = registry.selectExpr(
        "package_name AS src", "explode(array_distinct(dependencies)) AS dst"
    )
    return semi_join(declared_edges, "dst", _filter_packages(registry), "package_name")


def _filter_packages(registry: DataFrame) -> DataFrame:
    return registry.where("kind = 'package'")


def _get_service_ids(registry: DataFrame) -> DataFrame:
    return registry.where("kind = 'service'").selectExpr("package_name AS id")


def _find_vulnerable_packages(registry: DataFrame, least_severity: int) -> DataFrame:
    severities = _filter_packages(registry).selectExpr(
        "package_name AS id", "array_max(severities) AS max_severity"
    )
    return severities.where(col("max_severity") >= least_severity)


def find_service_paths(registry: DataFrame, max_hops: int) -> DataFrame:
    """Find all dependency paths from each service that have no repeated edges."""
    edges = build_dependency_edges(registry).withColumn("edge", struct("src", "dst"))
    service_paths = paths(
        _get_service_ids(registry), edges, max_hops, unique="edge"
    ).withColumn("path", format_path("vertices"))
    return service_paths.selectExpr(
        "path", "start AS service", "end AS package_name", "hops"
    )


def lineage(
    registry: DataFrame, sources: DataFrame, direction: str, max_hops: int
) -> DataFrame:
    """Find the simple paths from each `package_name` in `sources` to its 'dependencies' or 'dependents'."""
    if direction not in _DIRECTIONS:
        raise ValueError(
            f"direction must be one of {', '.join(_DIRECTIONS)}, not {direction!r}"
        )
    edges = orient_edges(build_dependency_edges(registry), _DIRECTIONS[direction])
    lineage_paths = paths(
        sources.selectExpr("package_name AS id").distinct(), edges, max_hops
    )
    lineage_paths = skew_join(
        lineage_paths, registry.selectExpr("package_name AS end", "kind"), "end"
    )
    return lineage_paths.select(
        inline(array(_build_lineage_struct(direction, col("vertices"), col("kind"))))
    )


def trace_full_lineage(registry: DataFrame, max_hops: int) -> DataFrame:
    """Return every artifact's `lineage` in both directions. One traversal suffices, since paths can be reversed."""
    lineage_paths = paths(
        registry.selectExpr("package_name AS id", "kind"),
        build_dependency_edges(registry),
        max_hops,
    )
    forward = _build_lineage_struct("dependencies", col("vertices"), lit("package"))
    return lineage_paths.select(
        inline(
            array(
                forward,
                _build_lineage_struct("dependents", reverse("vertices"), col("kind")),
            )
        )
    )


def _build_lineage_struct(direction: str, vertices: Column, end_kind: Column) -> Column:
    return struct(
        lit(direction).alias("direction"),
        format_path(vertices).alias("path"),
        vertices[0].alias("package_name"),
        element_at(vertices, -1).alias("end_name"),
        end_kind.alias("end_kind"),
        "hops",
    )


def dependents(registry: DataFrame, max_hops: int) -> DataFrame:
    """Return each package's dependent counts and maximum hop distance. Uses bitsets to avoid enumerating pairs."""
    sources = registry.selectExpr(
        "package_name AS id", "kind = 'service' AS is_service"
    )
    reach_counts = ReachSets.of(
        sources, build_dependency_edges(registry), max_hops
    ).counts()
    counts = reach_counts.groupBy(expr("id AS package_name")).agg(
        expr("sum(starts) FILTER (WHERE hops = 1) AS direct_dependents"),
        F.sum("starts").alias("all_dependents"),
        expr("sum(starts) FILTER (WHERE is_service) AS dependent_services"),
        F.max("hops").alias("farthest"),
    )
    return with_counts(
        _filter_packages(registry).select("package_name"), counts, "package_name"
    )


def compute_download_impact(registry: DataFrame) -> DataFrame:
    """Count each package's distinct transitive dependents, excluding itself, and sum their weekly downloads."""
    artifacts = registry.selectExpr("package_name AS id", "weekly_downloads AS weight")
    reach_totals = ReachSets.of(
        artifacts.select("id"), build_dependency_edges(registry), max_hops=None
    ).totals(artifacts)
    totals = reach_totals.groupBy(expr("id AS package_name")).agg(
        F.sum("starts").alias("dependents"),
        expr("sum(weight) FILTER (WHERE hops = 1) AS direct_downloads"),
        F.sum("weight").alias("affected_downloads"),
    )
    return with_counts(
        _filter_packages(registry).select("package_name"), totals, "package_name"
    )


def find_dependency_cycles(registry: DataFrame) -> DataFrame:
    """Return each artifact's strongly connected component (its minimum member ID) and whether it is on a cycle."""
    has_self_loop = "kind = 'package' AND array_contains(dependencies, package_name)"
    artifacts = registry.selectExpr(
        "package_name AS id", f"({has_self_loop}) IS TRUE AS lists_itself"
    )
    members = with_component_sizes(
        strongly_connected_components(artifacts, build_dependency_edges(registry))
    )
    return members.selectExpr(
        "id AS package_name",
        "component AS component_id",
        "component_size",
        "component_size > 1 OR lists_itself AS on_cycle",
    )


def find_shortest_cycles(registry: DataFrame) -> DataFrame:
    """For each package on a cycle, return its shortest cycle length and number of direct circular dependencies."""
    cycle_edges = stage(edges_on_cycles(build_dependency_edges(registry)))
    members = cycle_edges.groupBy(expr("src AS id"), "component").count()
    cycle_lengths = ReachSets.of(
        members.select("id"), cycle_edges, max_hops=None
    ).cycles()
    return members.join(cycle_lengths, "id").selectExpr(
        "id AS package_name",
        "component AS component_id",
        "hops AS cycle_length",
        "count AS circular_dependencies",
    )


def assign_build_waves(registry: DataFrame) -> DataFrame:
    """Assign each artifact its earliest build `wave` (0-based) in topological order. Cycle members share a wave."""
    layers = assign_topological_layers(
        registry.selectExpr("package_name AS id"), build_dependency_edges(registry)
    )
    return layers.selectExpr(
        "id AS package_name", "component AS component_id", "layer AS wave"
    )


def plan_rebuild(registry: DataFrame, least_severity: int) -> DataFrame:
    """Like `assign_build_waves`, but only for packages with severity >= `least_severity` and all their dependents."""
    edges = stage(build_dependency_edges(registry))
    affected = distances_to(
        _find_vulnerable_packages(registry, least_severity), edges, max_hops=None
    )
    layers = assign_topological_layers(
        affected.join(registry.selectExpr("package_name AS id", "kind"), "id"), edges
    )
    return layers.selectExpr(
        "id AS package_name",
        "kind",
        "distance AS hops_to_flaw",
        "component AS component_id",
        "layer AS wave",
    )


def find_paths_to_vulnerabilities(
    registry: DataFrame, least_severity: int, max_hops: int
) -> DataFrame:
    """Find all simple paths from a service to a package with a vulnerability of severity >= `least_severity`."""
    vulnerable = _find_vulnerable_packages(registry, least_severity)
    service_paths = paths(
        _get_service_ids(registry),
        build_dependency_edges(registry),
        max_hops,
        targets=vulnerable,
    )
    return skew_join(service_paths, vulnerable, expr("end = id")).select(
        format_path("vertices").alias("path"),
        expr("start AS service"),
        expr("vertices[1] AS direct_dependency"),
        expr("end AS package_name"),
        "max_severity",
        "hops",
    )


def find_vulnerability_exposure(
    registry: DataFrame, severity_above: int, max_hops: int
) -> DataFrame:
    """Find each service's reachable packages with severity > `severity_above`, with one shortest path to each."""
    vulnerable = (
        _filter_packages(registry)
        .select(
            "package_name",
            array_max("severities").alias("max_severity"),
            size(
                F.filter("severities", lambda severity: severity > severity_above)
            ).alias("vulnerabilities"),
        )
        .where("vulnerabilities > 0")
    )
    targets = vulnerable.selectExpr("package_name AS id")
    reachable = reach(
        _get_service_ids(registry),
        build_dependency_edges(registry),
        max_hops,
        with_path=True,
        targets=targets,
    )
    return (
        skew_join(reachable, vulnerable, expr("end = package_name"))
        .withColumn("example_path", format_path("vertices"))
        .selectExpr(
            "start AS service", *vulnerable.columns, "hops AS min_hops", "example_path"
        )
    )


def find_maintainer_exposure(registry: DataFrame, max_hops: int) -> DataFrame:
    """Return each (service, reachable package, maintainer) where the maintainer has a different, vulnerable package."""
    reachable = reach(
        _get_service_ids(registry), build_dependency_edges(registry), max_hops
    )
    return skew_join(
        reachable,
        _summarize_other_vulnerable_packages(registry),
        expr("end = package_name"),
    ).selectExpr(
        "start AS service",
        "package_name",
        "maintainer",
        "hops AS min_hops",
        "vulnerable_packages",
        "max_severity",
    )


def _summarize_other_vulnerable_packages(registry: DataFrame) -> DataFrame:
    """Per package and maintainer, return the count and maximum severity of the maintainer's other vulnerable packages.

    Avoids a self-join of each maintainer's packages by aggregating them to a few counts per severity, then
    subtracting each package's own contribution.
    """
    package_maintainers = checkpoint(
        _filter_packages(registry)
        .selectExpr(
            "package_name", "array_max(severities) AS own_severity", "maintainers"
        )
        .selectExpr(
            "package_name",
            "own_severity",
            "explode(array_distinct(maintainers)) AS maintainer",
        )
    )
    severity_counts = (
        package_maintainers.dropna()
        .groupBy("maintainer", expr("own_severity AS severity"))
        .count()
    )
    other_counts = skew_join(
        package_maintainers, severity_counts, "maintainer"
    ).withColumn("others", expr("count - int(severity <=> own_severity)"))
    return (
        other_counts.where("others > 0")
        .groupBy("package_name", "maintainer")
        .agg(
            F.sum("others").alias("vulnerable_packages"),
            F.max("severity").alias("max_severity"),
        )
    )
