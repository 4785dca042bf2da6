"""Supply chain reports over `supplier`, `part`, `lineitem`, `orders`, `customer`, `nation` and `region`."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from hopweave.domains.supply import network, parts
from hopweave.graph.model import PropertyGraph
from hopweave.sources.files import TableLoader, read_table


def _tables(spark: SparkSession, data_dir: str) -> TableLoader:
    return cache(partial(read_table, spark, data_dir))


def _load_graph(spark: SparkSession, data_dir: str) -> PropertyGraph:
    load_table = _tables(spark, data_dir)
    return network.build_supply_graph(load_table, load_table("lineitem"))


def supply_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the potential downstream impact of each supplier's failure.

    One row per supplier, counting its parts and the distinct orders and customers that use those parts, regardless
    of which supplier delivered them.
    """
    return network.compute_failure_impact(_load_graph(spark, data_dir))


def supply_single_source_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parts with a single supplier in a region.

    These are single points of failure. One row per region and part, with that supplier and the number of orders
    that use the part.
    """
    return network.find_single_source_parts(_load_graph(spark, data_dir))


def supply_shared_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parts shared between market segments.

    One row per part and pair of segments. A shortage of the part would affect both segments.
    """
    return network.find_shared_parts(_load_graph(spark, data_dir))


def supply_part_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling, worst-selling and most widely used parts.

    Sales are ranked by quantity, excluding parts with no orders; usage is ranked by distinct order count.
    """
    load_table = _tables(spark, data_dir)
    return parts.rank_parts(load_table("part"), load_table("lineitem"), k=5)


def supply_part_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full lineage of the five best-selling parts.

    One row per path from a part to an order, to that order's customer nation, or via a supplier to its region.
    """
    load_table = _tables(spark, data_dir)
    return parts.trace_lineage(
        network.build_supply_graph(
            load_table,
            parts.get_best_seller_lines(
                load_table("part"), load_table("lineitem"), k=5
            ),
        )
    )


def supply_customer_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier nations for each customer's orders."""
    return network.find_customer_supply_origins(_load_graph(spark, data_dir))


def supply_bill_of_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's parts and their suppliers.

    One row per path from an order via a part to the supplier of that part for that order.
    """
    return network.build_bill_of_materials(_load_graph(spark, data_dir))
