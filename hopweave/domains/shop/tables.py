"""Shop tables for analysis: deduplicate the export's per-purchase customer rows and give every row an id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from hopweave.functions.text import concat_key
from hopweave.operators.dedup import first_per_key
from hopweave.operators.joins import skew_join
from hopweave.sinks.store import TableStore
from hopweave.sources.csv_exports import CsvLayout
from hopweave.sources.files import TableLoader

SHOP_TABLES = {
    "customers": CsvLayout("customer_id, customer_unique_id, zip_prefix, city, state"),
    "sellers": CsvLayout("seller_id, city, state"),
    "products": CsvLayout("product_id, category"),
    "orders": CsvLayout("order_id, customer_id, status, purchased_at timestamp"),
    "order_items": CsvLayout(
        "order_id, order_item_id int, product_id, seller_id, price decimal(12,2)",
        key_fields=2,
    ),
    "order_payments": CsvLayout(
        "order_id, payment_sequential int, payment_value decimal(12,2)", key_fields=2
    ),
    "order_reviews": CsvLayout("review_id, order_id, score int, comment"),
}


def deduplicate_customers(load_table: TableLoader) -> DataFrame:
    """Return one row per `customer_unique_id`, keeping the address with the lowest `customer_id`."""
    customers = load_table("customers").where("customer_unique_id IS NOT NULL")
    return first_per_key(customers, ["customer_unique_id"], ["customer_id"]).drop(
        "customer_id"
    )


def get_person_orders(load_table: TableLoader) -> DataFrame:
    """Return the orders of known customers, re-keyed to `customer_unique_id`."""
    customer_keys = load_table("customers").select("customer_id", "customer_unique_id")
    return skew_join(load_table("orders"), customer_keys, "customer_id").drop(
        "customer_id"
    )


def build_tables(load_table: TableLoader, store: TableStore) -> None:
    """Write `customer`, `order`, `order_item`, `payment`, `review`, `seller` and `product`."""
    store.commit(
        {
            "customer": deduplicate_customers(load_table),
            "order": get_person_orders(load_table),
            "order_item": load_table("order_items").withColumn(
                "item_id", concat_key("-", "order_id", "order_item_id")
            ),
            "payment": load_table("order_payments").withColumn(
                "payment_id", concat_key("-", "order_id", "payment_sequential")
            ),
            "review": load_table("order_reviews"),
            "seller": load_table("sellers"),
            "product": load_table("products"),
        }
    )


def summarize_orders(store: TableStore) -> DataFrame:
    """Return each stored order with its customer's address, item ids and payment ids."""
    orders = skew_join(store["order"], store["customer"], "customer_unique_id", "left")
    child_tables = {
        "order_item": ("order_item_id", "item_id"),
        "payment": ("payment_sequential", "payment_id"),
    }
    for name, (sequence_col, id_col) in child_tables.items():
        sorted_ids = sort_array(collect_list(struct(sequence_col, id_col)))[id_col]
        orders = orders.join(
            store[name].groupBy("order_id").agg(sorted_ids.alias(f"{id_col}s")),
            "order_id",
            "left",
        )
    return orders.selectExpr(
        "order_id",
        "status",
        "purchased_at",
        "customer_unique_id",
        "zip_prefix",
        "city",
        "state",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(payment_ids, array()) AS payment_ids",
    )
