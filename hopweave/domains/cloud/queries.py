"""Cloud inventory reports over the `cloud` folder of `csv_lines`."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.domains.cloud import access, exposure, inventory, privileges
from hopweave.domains.cloud.inventory import (
    LINK_TABLES,
    VERTEX_TABLES,
    build_inventory_graph,
    read_inventory,
)
from hopweave.graph.integrity import integrity_report
from hopweave.graph.model import PropertyGraph

_FIREWALL_TABLES = (
    "VMInstances",
    "NetworkInterfaces",
    "SecurityGroups",
    "IngressRules",
)
_EXPOSURE_TABLES = (
    *_FIREWALL_TABLES,
    "PublicIPs",
    "Subnets",
    "VPCs",
    "InternetGatewayVPC",
    "InternetGateways",
)
_ROLE_TABLES = ("Roles", "RoleAssumeRole", "RoleResourceAccess", "Resources")


def _load_graph(spark: SparkSession, data_dir: str, *table_names: str) -> PropertyGraph:
    """Load the inventory graph. Pass `table_names` when joining many tables so the CSV lines are scanned only once."""
    export = read_inventory(spark, data_dir)
    return build_inventory_graph(
        export.filed(*table_names).table if table_names else export.table
    )


def cloud_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inventory graph and return all its edges by element ID.

    One row per label and vertex pair, with the number of parallel edges. Edges with a null or unknown endpoint are
    excluded.
    """
    export = read_inventory(spark, data_dir).filed(*VERTEX_TABLES, *LINK_TABLES)
    return inventory.count_parallel_edges(
        build_inventory_graph(export.table, check=True)
    )


def cloud_vertex_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the properties of all vertices in long format.

    One row per vertex and non-null property, as a string, so different labels can be searched and exported together.
    """
    return inventory.unpivot_vertex_properties(
        _load_graph(spark, data_dir, *VERTEX_TABLES)
    )


def cloud_graph_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, dangling edges and isolated vertices per label.

    Queries silently skip edges with a null or unknown endpoint. This report shows how many are skipped, with one row
    per label.
    """
    export = read_inventory(spark, data_dir).filed(*VERTEX_TABLES, *LINK_TABLES)
    raw_vertices = build_inventory_graph(export.good_lines).all_vertices()
    return integrity_report(build_inventory_graph(export.table), raw_vertices)


def cloud_admin_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users' admin access grants on internet gateways.

    One row per grant; duplicates are preserved.
    """
    return access.get_grants(_load_graph(spark, data_dir), level="admin")


def cloud_access_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's gateway accesses since December 2024, numbered newest first.

    One row per access log record with a known user and gateway.
    """
    return access.get_access_history(_load_graph(spark, data_dir), after="2024-12-01")


def cloud_top_access_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by gateway access count from January 2024 to March 2025.

    Users without accesses are ranked with a count of 0. Ties are broken by ascending user ID.
    """
    return access.rank_users_by_access_count(
        _load_graph(spark, data_dir),
        first="2024-01-01",
        last="2025-03-31 23:59:59",
        k=10,
    )


def cloud_access_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gateway accesses per region.

    One row per region, including those with no accesses, with the access count of its busiest gateway.
    """
    return access.count_accesses_by_region(_load_graph(spark, data_dir))


def cloud_unprotected_interfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network interfaces without a security group, along with any attached VMs.

    Interfaces that reference a nonexistent group count as unprotected. Interfaces without VMs are included.
    """
    return exposure.find_unprotected_interfaces(_load_graph(spark, data_dir))


def cloud_public_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return VMs reachable at a public IP, with their gateway rule and user counts.

    A VM is exposed if its interface has a public IP and is in a VPC with an internet gateway. One row
    per VM, IP and gateway.
    """
    access_tables = ("IngressRuleInternetGateway", "UserInternetGatewayAccess", "Users")
    return exposure.find_public_exposure(
        _load_graph(spark, data_dir, *_EXPOSURE_TABLES, *access_tables)
    )


def cloud_open_management_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return VMs whose security group opens SSH or RDP to 0.0.0.0/0.

    One row per open ingress rule and affected VM, whether or not the VM currently has a public IP.
    """
    return exposure.find_open_management_ports(
        _load_graph(spark, data_dir, *_FIREWALL_TABLES)
    )


def cloud_attack_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exposed VMs with an open management port and access to sensitive data.

    These findings have the highest priority: a compromised VM can reach PII or secrets through up to three role
    assumptions. One row per VM, IP and port.
    """
    return exposure.find_attack_paths(
        _load_graph(spark, data_dir, *_EXPOSURE_TABLES, *_ROLE_TABLES)
    )


def cloud_excessive_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the VMs and resources of roles with more than four permissions.

    These roles are candidates for least-privilege cleanup. One row per VM and role permission.
    """
    return privileges.find_overprivileged_roles(
        _load_graph(spark, data_dir), allowed_permissions=4
    )


def cloud_overprivileged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by number of reachable sensitive resources.

    Includes access through directly assigned roles and up to three further role assumptions. These accounts
    have the largest blast radius if compromised.
    """
    return privileges.rank_overprivileged_users(
        _load_graph(spark, data_dir, *_ROLE_TABLES, "Users", "UserRoleAssumption"), k=10
    )


def cloud_user_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reachable resources per user and sensitivity level.

    Shows how much of a user's access comes only from role chaining, up to three assumptions deep. `longest_chain` is
    the number of assumptions needed to reach the most distant resource.
    """
    return privileges.compute_reach_by_sensitivity(
        _load_graph(spark, data_dir, *_ROLE_TABLES, "Users", "UserRoleAssumption")
    )
