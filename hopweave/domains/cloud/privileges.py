"""Analysis of role permissions, granted directly or through role chaining."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, expr

from hopweave.functions.elements import element_id
from hopweave.graph.match import Match
from hopweave.graph.model import PropertyGraph, orient_edges
from hopweave.graph.reach_sets import ReachSets
from hopweave.graph.shortcuts import build_shortcuts
from hopweave.operators.distinct import count_two_hop_endpoints
from hopweave.operators.joins import semi_join, skew_join, tiled_join, with_counts
from hopweave.operators.ranking import smallest_k_per_group, top_k
from hopweave.plans.concurrency import run_concurrently
from hopweave.plans.staging import checkpoint

SENSITIVE_LEVELS = ("pii", "secret")
MAX_ROLE_HOPS = 3
SAMPLE_SIZE = 5


def summarize_user_permissions(graph: PropertyGraph) -> DataFrame:
    """Count each user's distinct roles and sum their permission counts. Users without roles get zeros."""
    roles = Match.start(graph, "Role", "role").degree(
        "ALLOWS_ACCESS_TO", "out", "permissions"
    )
    user_roles = (
        roles.into("CAN_ASSUME_ROLE", "u")
        .select("u.id AS user_id", "role.id", "permissions")
        .distinct()
    )
    totals = user_roles.groupBy("user_id").agg(
        count("*").alias("roles"), F.sum("permissions").alias("permissions")
    )
    return with_counts(
        graph.vertices("User").selectExpr("id AS user_id", "username"),
        totals,
        "user_id",
    )


def find_overprivileged_roles(
    graph: PropertyGraph, allowed_permissions: int
) -> DataFrame:
    """Return one row per VM and permission for roles whose permission count exceeds `allowed_permissions`."""
    roles = Match.start(graph, "Role", "role")
    permissions = checkpoint(
        roles.out("ALLOWS_ACCESS_TO", "res").select(
            "role.id AS role_id",
            "role.name AS role_name",
            "res.id AS resource_id",
            "res.name AS resource_name",
        )
    )
    counts = permissions.groupBy("role_id").agg(count("*").alias("permission_count"))
    overprivileged = skew_join(
        permissions,
        counts.where(col("permission_count") > allowed_permissions),
        "role_id",
    )
    vm_roles = graph.edge_rows("ASSIGNED_ROLE").selectExpr(
        "src AS vm_instance_id", "dst AS role_id"
    )
    return tiled_join(checkpoint(vm_roles), overprivileged, ["role_id"]).select(
        "vm_instance_id",
        "role_id",
        "role_name",
        "permission_count",
        "resource_id",
        "resource_name",
    )


class BlastRadius:
    """The sensitive resources each principal (`holder`) can reach from its roles (`role_id`) through role chaining.

    Principals and resources stay in separate DataFrames linked only by shortcuts (`via`). This avoids materializing
    the cross product of a widely assigned role's principals and resources.
    """

    def __init__(
        self,
        graph: PropertyGraph,
        assignments: DataFrame,
        sensitive_levels: Sequence[str] = SENSITIVE_LEVELS,
    ):
        assignments = checkpoint(assignments.select("holder", "role_id").distinct())
        resources = graph.vertices("Resource").where(
            col("sensitivity").isin(*sensitive_levels)
        )
        access_edges = (
            graph.edge_rows("ALLOWS_ACCESS_TO")
            .selectExpr("src AS id", "dst")
            .distinct()
        )
        grants = skew_join(
            access_edges, resources.selectExpr("id AS dst", "name"), "dst"
        )
        role_chains, shortcut_resources = build_shortcuts(
            assignments.selectExpr("role_id AS id"),
            graph.edges("CAN_ASSUME"),
            grants,
            MAX_ROLE_HOPS,
        )
        principal_shortcuts = (
            tiled_join(assignments.toDF("src", "start"), role_chains, ["start"])
            .select("src", "via")
            .distinct()
        )
        self._usable, self._allowed = run_concurrently(
            assignments.sparkSession,
            checkpoint,
            [principal_shortcuts, shortcut_resources],
        )

    def sizes(self) -> DataFrame:
        """Count the distinct reachable `resources` per `holder`, omitting principals that reach none."""
        return count_two_hop_endpoints(self._usable, self._allowed).toDF(
            "holder", "resources"
        )

    def with_samples(self, df: DataFrame) -> DataFrame:
        """Add `sample_resources`, the first `SAMPLE_SIZE` resource names in sort order for each row's `holder`."""
        df = checkpoint(df)
        principal_shortcuts = semi_join(
            self._usable, "src", df.select("holder").distinct(), "holder"
        )
        shortcut_resources = semi_join(
            self._allowed, "via", principal_shortcuts.select("via").distinct()
        )
        # Limiting before the join is safe: a principal's first k names are among the first k of its shortcuts.
        shortcut_samples = smallest_k_per_group(
            shortcut_resources, ["via"], "name", SAMPLE_SIZE, "names"
        )
        candidates = skew_join(principal_shortcuts, shortcut_samples, "via").selectExpr(
            "src AS holder", "explode(names) AS name"
        )
        samples = smallest_k_per_group(
            candidates, ["holder"], "name", SAMPLE_SIZE, "names"
        )
        joined = skew_join(df, samples, "holder", "left")
        return joined.selectExpr(
            *df.columns, "coalesce(names, array()) AS sample_resources"
        )


def rank_overprivileged_users(graph: PropertyGraph, k: int) -> DataFrame:
    """Return the top `k` users by number of sensitive resources reachable through their role chains."""
    blast_radius = BlastRadius(
        graph,
        graph.edges("CAN_ASSUME_ROLE").selectExpr("src AS holder", "dst AS role_id"),
    )
    users = graph.vertices("User").join(blast_radius.sizes(), expr("id = holder"))
    top_users = top_k(users, k, [desc("resources"), asc_nulls_last("username"), "id"])
    return blast_radius.with_samples(top_users).selectExpr(
        "id AS user_id",
        "place",
        "username",
        "account_status",
        "resources AS blast_radius",
        "sample_resources",
    )


def compute_reach_by_sensitivity(graph: PropertyGraph) -> DataFrame:
    """Count distinct reachable resources per user and sensitivity, in total and through directly assigned roles.

    Runs a multi-source reverse traversal from all resources to avoid materializing (user, resource) pairs.
    """
    resources = graph.vertices("Resource").select(
        element_id("Resource", "id").alias("id"), "sensitivity"
    )
    reversed_edges = orient_edges(
        graph.links(["CAN_ASSUME_ROLE", "CAN_ASSUME", "ALLOWS_ACCESS_TO"]), "in"
    )
    reach_counts = ReachSets.of(resources, reversed_edges, MAX_ROLE_HOPS + 2).counts()
    totals = reach_counts.groupBy("id", "sensitivity").agg(
        F.sum("starts").alias("resources"),
        expr("sum(if(hops = 2, starts, 0)) AS direct_resources"),
        expr("max(hops) - 2 AS longest_chain"),
    )
    users = graph.vertices("User").select(
        expr("id AS user_id"), element_id("User", "id").alias("id")
    )
    return users.join(totals, "id").drop("id")
