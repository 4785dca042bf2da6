"""Marketplace jobs and reports over the `shop` folder of `csv_lines`."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.domains.shop import sales, tables
from hopweave.sinks.store import TableStore
from hopweave.sources.csv_exports import CsvExport
from hopweave.sources.files import TableLoader

_SALES_TABLES = ("customers", "orders", "order_items")


def _tables(spark: SparkSession, data_dir: str, *table_names: str) -> TableLoader:
    return (
        CsvExport.read(spark, data_dir, "shop", tables.SHOP_TABLES)
        .filed(*table_names)
        .table
    )


def shop_tables_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shop tables and return each order with its customer, items and payments.

    The export has a new customer row for every purchase. Orders are re-keyed to `customer_unique_id` and use the
    address from that customer's first row.
    """
    store = TableStore.scratch(spark, "shop")
    tables.build_tables(_tables(spark, data_dir), store)
    return tables.summarize_orders(store)


def shop_sales_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten seller locations and top ten categories by sale count.

    A sale is an order item with a known customer, regardless of order status.
    """
    return sales.compute_sales_rankings(
        _tables(spark, data_dir, *_SALES_TABLES, "sellers", "products"), k=10
    )


def shop_seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's 2017 revenue and mean review score, with a rank for the ten highest rated.

    One row per seller with a sale. An order's review counts once for each of the seller's items in it.
    """
    load_table = _tables(spark, data_dir, *_SALES_TABLES, "sellers", "order_reviews")
    return sales.build_seller_scorecard(load_table, year=2017, k=10).withColumnRenamed(
        "revenue", "revenue_2017"
    )


def shop_city_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sale count within each city.

    One row per city and product. The city comes from the deduplicated customer record, not the individual purchase.
    """
    return sales.rank_products_by_city(
        _tables(spark, data_dir, *_SALES_TABLES, "products")
    )
