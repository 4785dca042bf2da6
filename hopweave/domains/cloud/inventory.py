"""Cloud inventory table schemas and the property graph defined in `graph.json`."""

import json
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from hopweave.graph.declaration import load_graph
from hopweave.graph.model import PropertyGraph
from hopweave.sources.csv_exports import CsvExport, CsvLayout
from hopweave.sources.files import TableLoader

VERTEX_TABLES = {
    "Users": CsvLayout(
        "user_id bigint, username, account_status, last_login timestamp"
    ),
    "InternetGateways": CsvLayout("internet_gateway_id bigint, name, region"),
    "VPCs": CsvLayout("vpc_id bigint, name"),
    "Subnets": CsvLayout("subnet_id bigint, vpc_id bigint, name"),
    "SecurityGroups": CsvLayout("security_group_id bigint, name"),
    "NetworkInterfaces": CsvLayout(
        "network_interface_id bigint, subnet_id bigint, security_group_id bigint, name"
    ),
    "VMInstances": CsvLayout(
        "vm_instance_id bigint, network_interface_id bigint, role_id bigint, name, availability_zone"
    ),
    "Roles": CsvLayout("role_id bigint, name"),
    "Resources": CsvLayout("resource_id uint64, name, type, sensitivity"),
    "PublicIPs": CsvLayout(
        "public_ip_id bigint, ip_address, network_interface_id bigint"
    ),
    "IngressRules": CsvLayout(
        "ingress_rule_id bigint, security_group_id bigint, protocol, port_range, source"
    ),
}
LINK_TABLES = {
    "InternetGatewayVPC": CsvLayout(
        "internet_gateway_id bigint, vpc_id bigint", key_fields=0
    ),
    "RoleResourceAccess": CsvLayout("role_id bigint, resource_id uint64", key_fields=0),
    "UserRoleAssumption": CsvLayout(
        "user_id bigint, role_id bigint, granted_at timestamp", key_fields=0
    ),
    "RoleAssumeRole": CsvLayout("from_role_id bigint, to_role_id bigint", key_fields=0),
    "IngressRuleInternetGateway": CsvLayout(
        "ingress_rule_id bigint, internet_gateway_id bigint", key_fields=0
    ),
    "UserInternetGatewayAccess": CsvLayout(
        "user_id bigint, internet_gateway_id bigint, access_level, granted_at timestamp",
        key_fields=0,
    ),
    "UserInternetGatewayAccessLog": CsvLayout(
        "log_id bigint, user_id bigint, internet_gateway_id bigint, access_time timestamp"
    ),
}
CLOUD_TABLES = {
    **VERTEX_TABLES,
    **LINK_TABLES,
    "Findings": CsvLayout(
        "finding_id bigint, vm_instance_id bigint, severity, last_observed_at timestamp, cve"
    ),
}


def read_inventory(spark: SparkSession, data_dir: str) -> CsvExport:
    """Read the cloud inventory CSV export from `data_dir`."""
    return CsvExport.read(spark, data_dir, "cloud", CLOUD_TABLES)


def declaration() -> dict:
    """Load the inventory graph definition (11 vertex labels and 14 edge labels)."""
    return json.loads(files(__package__).joinpath("graph.json").read_text())


def build_inventory_graph(
    load_table: TableLoader, check: bool = False
) -> PropertyGraph:
    """Build the graph, resolving tables by name with `load_table`. If `check` is set, validate them all up front."""
    return load_graph(
        declaration(), lambda table_ref: load_table(table_ref.table), check
    )


def count_parallel_edges(graph: PropertyGraph) -> DataFrame:
    """Count edges by label, source element ID and destination element ID."""
    return (
        graph.all_edges()
        .groupBy(expr("label AS edge_label"), "from_id", "to_id")
        .agg(count("*").alias("edges"))
    )


def unpivot_vertex_properties(graph: PropertyGraph) -> DataFrame:
    """Return one row per vertex and non-null property across all labels, with values as strings."""
    properties = graph.all_vertices().selectExpr(
        "*", "explode(properties) AS (property, property_value)"
    )
    return properties.where("property_value IS NOT NULL").select(
        "element_id", "property", "label", "property_value"
    )
