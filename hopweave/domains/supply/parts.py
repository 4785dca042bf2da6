"""Part rankings and supply and demand lineage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, countDistinct, desc, expr, lit

from hopweave.functions.columns import non_finite_to_null
from hopweave.functions.elements import format_path
from hopweave.graph.match import Match
from hopweave.graph.model import PropertyGraph
from hopweave.operators.dedup import union_all
from hopweave.operators.joins import with_counts
from hopweave.operators.ranking import top_k
from hopweave.plans.staging import checkpoint


def _sum_quantity() -> Column:
    return coalesce(F.sum(non_finite_to_null("l_quantity")), lit(0.0)).alias("quantity")


def rank_parts(parts: DataFrame, line_items: DataFrame, k: int) -> DataFrame:
    """Return the top and bottom `k` parts by quantity sold, and the top `k` by order count."""
    part_sales = line_items.groupBy(expr("l_partkey AS p_partkey")).agg(
        _sum_quantity(), countDistinct("l_orderkey").alias("order_count")
    )
    totals = checkpoint(
        with_counts(parts.select("p_partkey", "p_name"), part_sales, "p_partkey")
    )
    sold_parts = totals.where("order_count > 0")
    ranking_specs = {
        "best": (sold_parts, desc("quantity")),
        "worst": (sold_parts, asc("quantity")),
        "bottleneck": (totals, desc("order_count")),
    }
    return union_all(
        top_k(candidates, k, [sort_order, "p_partkey"]).select(
            lit(name).alias("ranking"), "place", *totals.columns
        )
        for name, (candidates, sort_order) in ranking_specs.items()
    )


def get_best_seller_lines(parts: DataFrame, line_items: DataFrame, k: int) -> DataFrame:
    """Return the line items of the top `k` known parts by quantity sold."""
    part_sales = (
        line_items.groupBy("l_partkey")
        .agg(_sum_quantity())
        .join(parts, expr("l_partkey = p_partkey"), "left_semi")
    )
    top_parts = top_k(part_sales, k, [desc("quantity"), "l_partkey"])
    return checkpoint(
        line_items.select("l_partkey", "l_orderkey", "l_suppkey").join(
            top_parts, "l_partkey", "left_semi"
        )
    )


def trace_lineage(graph: PropertyGraph) -> DataFrame:
    """Return the paths from each part to its orders, its customers' nations and its suppliers' regions."""
    parts = Match.start(graph, "Part", "p")
    orders = parts.into("USES", "o")
    matches_by_shape = {
        "order": orders,
        "demand": orders.out("PLACED_BY", "c").out("LIVES_IN", "n"),
        "supply": parts.into("SUPPLIES", "s").out("BASED_IN", "n").out("PART_OF", "r"),
    }
    return union_all(
        match.select(
            path=format_path(match.path(*match.labels)),
            p_partkey="p.id",
            shape=lit(shape),
            hops=lit(len(match.labels) - 1),
        )
        for shape, match in matches_by_shape.items()
    )
