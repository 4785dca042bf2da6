"""Delivery and restocking reports over the `logistics_*` tables."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.domains.logistics import depots, routes
from hopweave.graph.cheapest import CostIndex
from hopweave.sources.files import read_table


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, f"logistics_{name}") for name in names]


def warehouse_customer_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the routes from each product's warehouses to each customer by ascending distance.

    Identifies which warehouse should ship an order. One row per lot, leg and customer; null distances rank last.
    """
    inventory, distances, locations = _tables(
        spark, data_dir, "inventory", "distances", "locations"
    )
    (customers,) = _tables(spark, data_dir, "customers")
    return routes.rank_customer_routes(
        inventory, routes.get_valid_legs(distances, locations), customers
    )


def warehouse_restock_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the out-of-stock products at each location and the nearest warehouse that can restock them.

    One row per product and location with a total quantity of zero or less, even if no source warehouse is available.
    """
    inventory, distances, locations = _tables(
        spark, data_dir, "inventory", "distances", "locations"
    )
    return routes.find_restock_sources(
        inventory, routes.get_valid_legs(distances, locations), locations
    )


def _load_delivery_index(spark: SparkSession, data_dir: str) -> CostIndex:
    inventory, distances, locations = _tables(
        spark, data_dir, "inventory", "distances", "locations"
    )
    return depots.build_delivery_index(
        depots.find_depots(inventory, locations),
        routes.get_valid_legs(distances, locations),
    )


def depot_delivery_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest route to each customer from any depot (a warehouse with at least twice the mean stock).

    Assigns each customer to a depot. One row per customer, with nulls if the customer is unreachable.
    """
    return depots.find_delivery_routes(
        _load_delivery_index(spark, data_dir), *_tables(spark, data_dir, "customers")
    )


def depot_leg_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum detour needed to route any depot-to-customer delivery through each leg.

    Legs with a detour of 0 lie on a shortest route. Legs with a small detour are alternatives when others close.
    """
    return depots.compute_leg_detours(
        _load_delivery_index(spark, data_dir), *_tables(spark, data_dir, "customers")
    )
