"""Sales reports by seller, product and location. A sale is an order item with a known customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, try_divide, when

from hopweave.domains.shop.tables import get_person_orders, deduplicate_customers
from hopweave.functions.text import concat_key
from hopweave.functions.times import in_time_range
from hopweave.operators.dedup import union_all
from hopweave.operators.joins import semi_join, skew_join, with_counts
from hopweave.operators.ordered import number_rows
from hopweave.operators.ranking import top_k
from hopweave.plans.staging import checkpoint
from hopweave.sources.files import TableLoader


def _join_order_items(load_table: TableLoader) -> DataFrame:
    return skew_join(
        load_table("order_items"), get_person_orders(load_table), "order_id"
    )


def compute_sales_rankings(load_table: TableLoader, k: int) -> DataFrame:
    """Return the top `k` seller locations and top `k` product categories by sale count."""
    sale_counts = checkpoint(
        _join_order_items(load_table).groupBy("seller_id", "product_id").count()
    )
    location = concat_key(", ", "city", "state", default="unknown")
    dimensions = {
        "location": load_table("sellers").select("seller_id", location.alias("entry")),
        "category": load_table("products")
        .selectExpr("product_id", "category AS entry")
        .dropna(),
    }

    def rank_dimension(name: str) -> DataFrame:
        join_key = dimensions[name].columns[0]
        key_counts = sale_counts.groupBy(join_key).agg(F.sum("count").alias("count"))
        totals = (
            key_counts.join(dimensions[name], join_key)
            .groupBy("entry")
            .agg(F.sum("count").alias("sale_count"))
        )
        top_entries = top_k(totals, k, [desc("sale_count"), "entry"])
        return top_entries.select(
            lit(name).alias("ranking"), "entry", "place", "sale_count"
        )

    return union_all(rank_dimension(name) for name in dimensions)


def build_seller_scorecard(load_table: TableLoader, year: int, k: int) -> DataFrame:
    """Return each seller's `revenue` for `year` and all-time mean score, with a `rating_place` for the top `k`."""
    scores = (
        load_table("order_reviews")
        .groupBy("order_id")
        .agg(count("score").alias("scores"), F.sum("score").alias("points"))
    )
    revenue_in_year = when(
        in_time_range("purchased_at", f"{year}-01-01", f"{year + 1}-01-01"),
        col("price"),
    )
    totals = (
        with_counts(_join_order_items(load_table), scores, "order_id")
        .groupBy("seller_id")
        .agg(
            coalesce(F.sum(revenue_in_year), lit(0))
            .cast("decimal(18,2)")
            .alias("revenue"),
            F.sum("scores").alias("ratings"),
            try_divide(F.sum("points"), F.sum("scores")).alias("mean_score"),
        )
    )
    sellers = checkpoint(totals.join(load_table("sellers"), "seller_id", "left_semi"))
    top_rated = top_k(
        sellers.where("mean_score IS NOT NULL"), k, [desc("mean_score"), "seller_id"]
    )
    return sellers.join(
        top_rated.selectExpr("seller_id", "place AS rating_place"), "seller_id", "left"
    )


def rank_products_by_city(load_table: TableLoader) -> DataFrame:
    """Rank products by sale count within each customer city."""
    customers = deduplicate_customers(load_table).where("city IS NOT NULL")
    grouped_sales = skew_join(
        _join_order_items(load_table), customers, "customer_unique_id"
    ).groupBy("city", "product_id")
    counts = semi_join(
        grouped_sales.agg(count("*").alias("sale_count")),
        "product_id",
        load_table("products"),
    )
    return number_rows(
        counts, "place", order=[desc("sale_count"), "product_id"], by=["city"]
    )
