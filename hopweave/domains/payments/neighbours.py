"""User lookups and payment neighbourhood traversal."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    countDistinct,
    desc_nulls_last,
    expr,
    lit,
)

from hopweave.functions.columns import ColumnOrName
from hopweave.operators.dedup import union_all
from hopweave.operators.joins import semi_join, skew_join, tiled_join
from hopweave.operators.ordered import number_rows
from hopweave.plans.staging import stage

IS_CONFIRMED_FRAUD = "fraud_money_transfer <=> 1"


def find_neighbourhoods(
    users: DataFrame, transfers: DataFrame, seeds: ColumnOrName | DataFrame
) -> DataFrame:
    """Count `walks` per seed user, walk `shape` and neighbour.

    `seeds` is a filter on `users` or a DataFrame of `user_id`s. The shapes are 'self', 'out' and 'in' (one hop), and
    'out_out' (two hops). Transfers are pre-aggregated per user pair and the counts multiplied to avoid enumerating walks.
    """
    if isinstance(seeds, DataFrame):
        seed_users = users.join(seeds, "user_id", "left_semi")
    else:
        seed_users = users.where(seeds)
    seed_users = stage(seed_users.select("user_id"))
    pairs = transfers.groupBy(expr("from_user_id AS src"), expr("to_user_id AS dst"))
    pairs = stage(pairs.agg(countDistinct("transfer_id").alias("walks")))

    one_hop = stage(
        semi_join(
            semi_join(pairs, "src", seed_users, "user_id"), "dst", users, "user_id"
        )
    )
    two_hop = tiled_join(
        one_hop.toDF("src", "via", "walks"),
        pairs.toDF("via", "dst", "more"),
        ["via"],
        measure_now=True,
    )
    walks_by_shape = {
        "self": seed_users.selectExpr(
            "user_id AS src", "user_id AS dst", "1L AS walks"
        ),
        "out": one_hop,
        "in": semi_join(
            pairs.toDF("dst", "src", "walks"), "src", seed_users, "user_id"
        ),
        "out_out": two_hop.groupBy("src", "dst").agg(
            expr("sum(walks * more) AS walks")
        ),
    }
    walks = union_all(
        df.withColumn("shape", lit(shape)) for shape, df in walks_by_shape.items()
    )
    return skew_join(walks, users, expr("dst = user_id")).selectExpr(
        "src AS user_id",
        "shape",
        "dst AS neighbour_id",
        "walks",
        "guid AS neighbour_guid",
        f"{IS_CONFIRMED_FRAUD} AS neighbour_confirmed",
    )


def get_users_in_rank_range(
    users: DataFrame,
    sort_column: str,
    min_rank: int,
    max_rank: int,
    descending: bool = False,
) -> DataFrame:
    """Return users ranked `min_rank` to `max_rank` by `sort_column` (1-based `place`, nulls last, ties broken by id)."""
    sort_order = [
        desc_nulls_last("value") if descending else asc_nulls_last("value"),
        "user_id",
    ]
    ranked = number_rows(
        users.select("user_id", col(sort_column).alias("value")), "place", sort_order
    )
    return users.join(
        ranked.where(col("place").between(min_rank, max_rank)).drop("value"), "user_id"
    )
