"""Multi-leg delivery routing from depots (large warehouses), since most locations have no direct leg from one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hopweave.functions.elements import format_path
from hopweave.graph.cheapest import CostIndex
from hopweave.operators.joins import semi_join, skew_join
from hopweave.operators.ranking import scalar_aggregate
from hopweave.plans.staging import stage

# Distances are summed as integer thousandths so that routes of equal length tie exactly.
_DISTANCE_SCALE = 1000


def find_depots(
    inventory: DataFrame, locations: DataFrame, min_stock_ratio: int = 2
) -> DataFrame:
    """Return the `id` of each known location with at least `min_stock_ratio` times the mean stock.

    The mean includes only known locations with positive stock.
    """
    stock_levels = (
        inventory.groupBy("location_id")
        .agg(F.sum("quantity").alias("stock"))
        .where("stock > 0")
    )
    stock_levels = stage(semi_join(stock_levels, "location_id", locations))
    return stock_levels.where(
        col("stock") >= min_stock_ratio * scalar_aggregate(stock_levels, "avg(stock)")
    ).selectExpr("location_id AS id")


def build_delivery_index(origins: DataFrame, legs: DataFrame) -> CostIndex:
    """Index each location's distance from the nearest origin, ignoring legs with an unknown or negative distance."""
    cost_expr = f"try_cast(round(distance * {_DISTANCE_SCALE}) AS bigint) AS cost"
    return CostIndex.of(
        origins, legs.where("distance >= 0").selectExpr("src", "dst", cost_expr)
    )


def find_delivery_routes(index: CostIndex, customers: DataFrame) -> DataFrame:
    """Return each customer's nearest depot and the shortest route from it, or nulls if the customer is unreachable."""
    customer_routes = skew_join(
        customers, index.routes(), expr("location_id = end"), "left"
    )
    return customer_routes.select(
        "customer_id",
        "location_id",
        expr("start AS depot_location_id"),
        format_path("vertices").alias("route"),
        expr("hops AS legs"),
        (col("cost") / _DISTANCE_SCALE).alias("distance"),
    )


def compute_leg_detours(index: CostIndex, customers: DataFrame) -> DataFrame:
    """Compute the minimum detour that each leg on a depot-to-customer route adds to any delivery.

    For parallel legs, only the shortest is included.
    """
    return index.detours(customers.selectExpr("location_id AS id")).selectExpr(
        "src AS from_location_id",
        "dst AS to_location_id",
        f"cost / {_DISTANCE_SCALE} AS distance",
        "start AS depot_location_id",
        f"detour / {_DISTANCE_SCALE} AS least_detour",
    )
