"""Fraud detection over `pay_users` and `pay_transfers`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hopweave.domains.payments import neighbours, rings
from hopweave.sinks.store import TableStore
from hopweave.sources.files import read_table


def _run_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, DataFrame, TableStore], None],
) -> TableStore:
    store = TableStore.scratch(spark, job.__name__)
    job(
        read_table(spark, data_dir, "pay_users"),
        read_table(spark, data_dir, "pay_transfers"),
        store,
    )
    return store


def pay_shared_card_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment tables and return the numbered sender-receiver pairs that share a card.

    Paying someone who holds the same card suggests one actor behind both accounts. One row per sender and receiver.
    """
    edges = _run_job(spark, data_dir, rings.build_tables)["shared_card_transfer"]
    return edges.select("from_user_id", "to_user_id", "pair_id", "shared_cards")


def pay_user_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a ring based on shared-card transfers.

    A ring is a connected component, identified by its minimum user id. Users without such transfers are singletons.
    """
    return _run_job(spark, data_dir, rings.find_rings)["user_component"].drop("place")


def pay_fraud_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unconfirmed users who share a ring with a confirmed fraudster.

    One row per suspect, with the ring's size and fraudster count.
    """
    return _run_job(spark, data_dir, rings.find_suspects)["suspect"]


def pay_fraud_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all confirmed fraudsters with their payees, payers and two-hop payees.

    Intended as the starting point of an investigation. One row per fraudster, walk shape and neighbour.
    """
    users = read_table(spark, data_dir, "pay_users")
    transfers = read_table(spark, data_dir, "pay_transfers")
    return neighbours.find_neighbourhoods(
        users, transfers, neighbours.IS_CONFIRMED_FRAUD
    )
