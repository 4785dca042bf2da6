"""Internet exposure and attack path analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, countDistinct, expr

from hopweave.domains.cloud.privileges import BlastRadius
from hopweave.graph.match import Match
from hopweave.graph.model import PropertyGraph
from hopweave.operators.joins import skew_join, tiled_join, with_counts
from hopweave.plans.staging import checkpoint

ALL_IPV4_CIDR = "0.0.0.0/0"
# SSH and RDP.
MANAGEMENT_PORTS = ("22", "3389")


def find_unprotected_interfaces(graph: PropertyGraph) -> DataFrame:
    """Return network interfaces without a security group, along with any attached VMs."""
    unprotected = Match.start(graph, "NetworkInterface", "nic").lacking(
        "PROTECTS", "in"
    )
    return unprotected.out("ATTACHED_TO", "vm", optional=True).select(
        "nic.id AS network_interface_id",
        "vm.id AS vm_instance_id",
        "nic.name AS interface_name",
        "vm.name AS vm_name",
    )


def find_open_management_ports(graph: PropertyGraph) -> DataFrame:
    """Return each (ingress rule, VM) pair where the rule opens a management port to 0.0.0.0/0."""
    protected_vms = (
        Match.start(graph, "VMInstance", "vm")
        .into("ATTACHED_TO", "nic")
        .into("PROTECTS", "sg")
    )
    vms = protected_vms.select(
        "sg.id AS security_group_id",
        "vm.id AS vm_instance_id",
        "nic.id AS network_interface_id",
        "vm.name AS vm_name",
    )
    return tiled_join(
        checkpoint(vms),
        checkpoint(_find_open_ingress_rules(graph)),
        ["security_group_id"],
    ).select(
        "ingress_rule_id",
        "vm_instance_id",
        "security_group_id",
        "port_range",
        "network_interface_id",
        "vm_name",
    )


def find_public_exposure(graph: PropertyGraph) -> DataFrame:
    """Return each exposed (VM, public IP, gateway) combination with its gateway rule and user counts.

    `chains` is the number of (rule, user) pairs, computed by multiplying the counts instead of enumerating the pairs.
    """
    vms = (
        _match_public_vms(graph)
        .back("nic")
        .into("PROTECTS", "sg", optional=True)
        .select(
            "vm.id AS vm_instance_id",
            "vm.name AS vm_name",
            "ip.id AS public_ip_id",
            "ip.ip_address",
            "vpc.id AS vpc_id",
            "vpc.name AS vpc_name",
            "sg.id AS security_group_id",
        )
    )
    routes = Match.start(graph, "InternetGateway", "gw").out("GATEWAY_TO", "vpc")
    gateways = routes.select(
        "vpc.id AS vpc_id", "gw.id AS internet_gateway_id", "gw.name AS gateway_name"
    ).distinct()
    grants_by_gateway = graph.edges("ACCESS").groupBy(
        expr("dst AS internet_gateway_id")
    )
    gateways = with_counts(
        gateways,
        grants_by_gateway.agg(countDistinct("src").alias("gateway_users")),
        "internet_gateway_id",
    )
    rules = (
        Match.start(graph, "IngressRule", "rule")
        .having("ALLOWS_TRAFFIC_FROM", "out")
        .into("HAS_RULE", "sg")
    )
    rule_counts = rules.rows.groupBy(expr("sg.id AS security_group_id")).agg(
        count("*").alias("gateway_rules")
    )

    vms = with_counts(vms, rule_counts, "security_group_id")
    return tiled_join(checkpoint(vms), checkpoint(gateways), ["vpc_id"]).selectExpr(
        "vm_instance_id",
        "public_ip_id",
        "internet_gateway_id",
        "vm_name",
        "ip_address",
        "vpc_name",
        "gateway_name",
        "gateway_rules",
        "gateway_users",
        "gateway_rules * gateway_users AS chains",
    )


def find_attack_paths(graph: PropertyGraph) -> DataFrame:
    """Return exposed VMs that have an open management port and a role chain to sensitive resources."""
    exposed_vms = _match_public_vms(graph).having("GATEWAY_TO", "in")
    vms = (
        exposed_vms.back("nic")
        .into("PROTECTS", "sg")
        .back("vm")
        .out("ASSIGNED_ROLE", "role")
        .select(
            "vm.id AS vm_instance_id",
            "vm.name AS vm_name",
            "ip.id AS public_ip_id",
            "ip.ip_address",
            "sg.id AS security_group_id",
            "role.id AS role_id",
            "role.name AS assigned_role",
        )
    )
    open_ports = (
        _find_open_ingress_rules(graph)
        .selectExpr("security_group_id", "port_range AS open_port")
        .distinct()
    )
    entry_points = checkpoint(skew_join(vms, open_ports, "security_group_id"))
    blast_radius = BlastRadius(
        graph, entry_points.selectExpr("role_id AS holder", "role_id")
    )
    attack_paths = skew_join(
        entry_points, blast_radius.sizes(), expr("role_id = holder")
    )
    return blast_radius.with_samples(attack_paths).selectExpr(
        "vm_instance_id",
        "public_ip_id",
        "open_port",
        "vm_name",
        "ip_address",
        "assigned_role",
        "resources AS sensitive_resources",
        "sample_resources",
    )


def _match_public_vms(graph: PropertyGraph) -> Match:
    """Match VMs (`vm`) whose interface (`nic`) has a public IP (`ip`). The traversal ends at `vpc`."""
    interfaces = Match.start(graph, "PublicIP", "ip").into("HAS_PUBLIC_IP", "nic")
    return (
        interfaces.out("ATTACHED_TO", "vm")
        .back("nic")
        .into("HOSTS_INTERFACE", "subnet")
        .into("CONTAINS", "vpc")
    )


def _find_open_ingress_rules(graph: PropertyGraph) -> DataFrame:
    is_open = (col("rule.source") == ALL_IPV4_CIDR) & col("rule.port_range").isin(
        *MANAGEMENT_PORTS
    )
    rules = (
        Match.start(graph, "IngressRule", "rule").where(is_open).into("HAS_RULE", "sg")
    )
    return rules.select(
        "rule.id AS ingress_rule_id", "sg.id AS security_group_id", "rule.port_range"
    )
