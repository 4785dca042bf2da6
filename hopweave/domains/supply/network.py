"""Supply graph construction and dependency analysis."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct, expr, struct

from hopweave.functions.elements import format_path
from hopweave.graph.match import Match
from hopweave.graph.model import PropertyGraph
from hopweave.operators.distinct import count_two_hop_endpoints
from hopweave.operators.joins import co_member_pairs, semi_join, skew_join, with_counts
from hopweave.plans.staging import checkpoint, stage_and_release
from hopweave.sources.files import TableLoader


def build_supply_graph(load_table: TableLoader, line_items: DataFrame) -> PropertyGraph:
    """Build the supply graph, with distinct edges among suppliers, parts and orders that share a line item."""
    graph = PropertyGraph()
    vertex_tables = {
        "Supplier": ("supplier", "s_suppkey"),
        "Part": ("part", "p_partkey"),
        "Order": ("orders", "o_orderkey"),
        "Customer": ("customer", "c_custkey"),
        "Nation": ("nation", "n_nationkey"),
        "Region": ("region", "r_regionkey"),
    }
    for label, (name, key) in vertex_tables.items():
        graph.add_vertices(label, partial(load_table, name), key)
    order = ("Order", "l_orderkey")
    part = ("Part", "l_partkey")
    supplier = ("Supplier", "l_suppkey")
    line_edges = {
        "SUPPLIES": (supplier, part),
        "USES": (order, part),
        "DELIVERED_BY": (order, supplier),
    }
    for label, (source, target) in line_edges.items():
        graph.add_edges(
            label, line_items.select(source[1], target[1]).distinct(), source, target
        )
    # A delivery is a three-way relationship (order, part, supplier), so it needs a vertex rather than an edge.
    deliveries = line_items.select(order[1], part[1], supplier[1]).distinct()
    graph.add_vertices("Delivery", deliveries.withColumn("key", struct("*")), "key")
    for label, (target, column) in {
        "FOR_ORDER": order,
        "OF_PART": part,
        "FROM_SUPPLIER": supplier,
    }.items():
        graph.add_foreign_key(label, ("Delivery", column), (target, "id"))
    return (
        graph.add_foreign_key("PLACED_BY", ("Order", "o_custkey"), ("Customer", "id"))
        .add_foreign_key("LIVES_IN", ("Customer", "c_nationkey"), ("Nation", "id"))
        .add_foreign_key("BASED_IN", ("Supplier", "s_nationkey"), ("Nation", "id"))
        .add_foreign_key("PART_OF", ("Nation", "n_regionkey"), ("Region", "id"))
    )


def compute_failure_impact(graph: PropertyGraph) -> DataFrame:
    """Count each supplier's parts, the orders and customers that use them, and the paths to those customers."""
    supplies = graph.edges("SUPPLIES").selectExpr("src", "dst AS via")
    placed_by = graph.edges("PLACED_BY").selectExpr("src", "dst AS customer")
    uses = skew_join(graph.edges("USES"), placed_by, "src", "left")
    uses = stage_and_release(uses.selectExpr("dst AS via", "src AS dst", "customer"))

    impact_counts = count_two_hop_endpoints(
        supplies, uses, {"orders": "dst", "customers": "customer"}, with_paths=True
    )
    suppliers = graph.vertices("Supplier").selectExpr("id AS src")
    return with_counts(suppliers, impact_counts, "src").selectExpr(
        "src AS s_suppkey",
        "middles AS parts",
        "orders AS affected_orders",
        "customers AS affected_customers",
        "customers_paths AS paths",
    )


def find_single_source_parts(graph: PropertyGraph) -> DataFrame:
    """Return parts that have exactly one supplier in a region, with the number of orders that use them."""
    region_match = (
        Match.start(graph, "Supplier", "s").out("BASED_IN", "n").out("PART_OF", "r")
    )
    regions = region_match.select("s.id AS src", "r.id AS region", "r.r_name")
    sources = skew_join(graph.edge_rows("SUPPLIES"), regions, "src").groupBy(
        "region", "r_name", expr("dst AS id")
    )
    single_source = sources.agg(
        count("*").alias("suppliers"), F.min("src").alias("s_suppkey")
    ).where("suppliers = 1")
    demand = semi_join(
        graph.edge_rows("USES"), "src", graph.vertices("Order"), "id"
    ).groupBy(expr("dst AS id"))
    # All three inputs have at most a few rows per part, so regular joins can reuse the same partitioning.
    return (
        single_source.join(graph.vertices("Part"), "id", "left_semi")
        .join(demand.count(), "id", "left")
        .selectExpr(
            "r_name",
            "id AS p_partkey",
            "s_suppkey",
            "nvl(count, 0) AS dependent_orders",
        )
    )


def find_shared_parts(graph: PropertyGraph) -> DataFrame:
    """Return the pairs of market segments that order each part. Orders are aggregated before segments are paired."""
    customers = Match.start(graph, "Customer", "c").where("c.c_mktsegment IS NOT NULL")
    part_match = customers.into("PLACED_BY", "o").out("USES", "p")
    demand = part_match.rows.groupBy(
        expr("p.id AS p_partkey"), expr("c.c_mktsegment AS segment")
    )
    pairs = co_member_pairs(
        checkpoint(demand.agg(count("*").alias("orders"))),
        group="p_partkey",
        member="segment",
    )
    return pairs.selectExpr(
        "segment_a",
        "segment_b",
        "p_partkey",
        "orders_a",
        "orders_b",
        "orders_a * orders_b AS paths",
    )


def find_customer_supply_origins(graph: PropertyGraph) -> DataFrame:
    """Count deliveries and distinct suppliers per customer and supplier nation."""
    supplier_match = (
        Match.start(graph, "Order", "o")
        .out("PLACED_BY", "c")
        .back("o")
        .out("DELIVERED_BY", "s")
    )
    origins = supplier_match.out("BASED_IN", "n").rows.groupBy(
        expr("c.id AS c_custkey"), "n.n_name"
    )
    return origins.agg(
        count("*").alias("deliveries"), countDistinct("s.id").alias("suppliers")
    )


def build_bill_of_materials(graph: PropertyGraph) -> DataFrame:
    """Return each order's parts, with the suppliers that delivered them for that order."""
    part_match = (
        Match.start(graph, "Order", "o")
        .into("FOR_ORDER", "delivery")
        .out("OF_PART", "p")
    )
    bom_match = part_match.back("delivery").out("FROM_SUPPLIER", "s")
    return bom_match.select(
        "o.id AS o_orderkey",
        "p.p_name",
        "s.s_name",
        path=format_path(bom_match.path("o", "p", "s")),
    )
