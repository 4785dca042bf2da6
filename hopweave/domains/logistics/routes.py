"""Direct shipping and restocking routes. A route is a single leg; legs are neither chained nor reversed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, expr, struct

from hopweave.functions.columns import non_finite_to_null
from hopweave.operators.joins import semi_join, links_within_groups, tiled_join
from hopweave.operators.ordered import number_rows
from hopweave.plans.staging import stage


def get_valid_legs(distances: DataFrame, locations: DataFrame) -> DataFrame:
    """Return deduplicated legs between known locations as `distance_id`, `src`, `dst` and `distance`."""
    legs = distances.selectExpr(
        "distance_id", "from_location_id AS src", "to_location_id AS dst", "distance"
    )
    for endpoint in ("src", "dst"):
        legs = semi_join(legs, endpoint, locations, "location_id")
    return stage(legs.dropDuplicates(["distance_id"]))


def rank_customer_routes(
    inventory: DataFrame, legs: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join lots to outbound legs and destination customers, ranked by distance (`place`) per product and customer.

    Customers at the same location share a ranking, so routes are ranked per location before the customer join fans out.
    """
    lots = inventory.where("product_id IS NOT NULL").selectExpr(
        "inventory_id", "product_id", "location_id AS src"
    )
    sort_order = [asc_nulls_last("distance"), "inventory_id", "distance_id"]
    candidate_routes = stage(tiled_join(lots, legs, ["src"], measure_now=True))
    ranked = stage(
        number_rows(candidate_routes, "place", sort_order, by=["product_id", "dst"])
    )
    customer_locations = customers.selectExpr(
        "customer_id", "customer_name", "location_id AS dst"
    )
    return tiled_join(ranked, customer_locations, ["dst"], measure_now=True).selectExpr(
        "inventory_id",
        "distance_id",
        "customer_id",
        "product_id",
        "customer_name",
        "src AS warehouse_location_id",
        "dst AS customer_location_id",
        "distance",
        "place",
    )


def find_restock_sources(
    inventory: DataFrame, legs: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return each out-of-stock product and location with its number of restock `sources` and the nearest one.

    Each leg is joined to the products of the endpoint that has fewer, which avoids join fan-out from large warehouses
    and widely stocked products.
    """
    grouped_lots = inventory.where("product_id IS NOT NULL").groupBy(
        "product_id", "location_id"
    )
    stock_levels = stage(
        grouped_lots.agg(expr("nvl(sum(quantity), 0) AS stock")).join(
            locations, "location_id", "left_semi"
        )
    )
    shortest_legs = (
        legs.groupBy("src", "dst")
        .agg(F.min(non_finite_to_null("distance")).alias("distance"))
        .dropna()
    )
    product_locations = stock_levels.selectExpr(
        "product_id AS group", "location_id AS member", "stock"
    )
    restock_routes = links_within_groups(shortest_legs, product_locations).where(
        "src_stock > 0 AND dst_stock <= 0"
    )
    sources = restock_routes.groupBy(
        expr("group AS product_id"), expr("dst AS location_id")
    ).agg(
        count("*").alias("sources"),
        F.min(struct("distance", "src", "src_stock")).alias("nearest"),
    )
    return (
        stock_levels.where("stock <= 0")
        .join(sources, ["product_id", "location_id"], "left")
        .selectExpr(
            "product_id",
            "location_id",
            "stock",
            "nvl(sources, 0) AS sources",
            "nearest.src AS source_location_id",
            "nearest.distance",
            "nearest.src_stock AS source_stock",
        )
    )
