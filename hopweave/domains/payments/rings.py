"""Fraud ring detection. Users linked by a transfer and a shared card are likely one actor, so fraud implicates both."""

from pyspark.sql import DataFrame

from hopweave.graph.components import (
    connected_components,
    find_partially_flagged_components,
    rank_members,
    with_component_sizes,
)
from hopweave.operators.joins import links_within_groups
from hopweave.operators.ordered import number_rows
from hopweave.plans.staging import checkpoint
from hopweave.sinks.store import TableStore
from hopweave.sources.files import try_cast_columns


def find_shared_card_pairs(users: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return sender-receiver pairs that share at least one card, with their `shared_cards` count.

    Cards are compared only along transfer edges, which avoids generating all pairs of holders of a widely shared card.
    """
    card_holders = users.selectExpr(
        "user_id AS member", "explode(array_distinct(cards.card_id)) AS group"
    ).dropna()
    edges = transfers.selectExpr("from_user_id AS src", "to_user_id AS dst").distinct()
    shared_counts = (
        links_within_groups(edges, checkpoint(card_holders))
        .groupBy("src", "dst")
        .count()
    )
    return shared_counts.toDF("from_user_id", "to_user_id", "shared_cards")


def build_tables(users: DataFrame, transfers: DataFrame, store: TableStore) -> None:
    """Write the typed `user`, `user_card` and `transfer` tables, and the edge table `shared_card_transfer`."""
    cards = users.selectExpr("user_id", "inline(cards)").where("card_id IS NOT NULL")
    pairs = checkpoint(find_shared_card_pairs(users, transfers))
    store.commit(
        {
            "user": try_cast_columns(
                users.drop("cards"), {"first_chargeback_date": "date"}
            ),
            "user_card": try_cast_columns(cards, {"card_date": "date"}).distinct(),
            "transfer": transfers.distinct(),
            "shared_card_transfer": number_rows(
                pairs, "pair_id", order=["from_user_id", "to_user_id"]
            ),
        }
    )


def _find_components(users: DataFrame, transfers: DataFrame) -> DataFrame:
    vertices = users.selectExpr(
        "user_id AS id", "fraud_money_transfer <=> 1 AS confirmed"
    )
    edges = find_shared_card_pairs(users, transfers).selectExpr(
        "from_user_id AS src", "to_user_id AS dst"
    )
    return checkpoint(connected_components(vertices, edges))


def find_rings(users: DataFrame, transfers: DataFrame, store: TableStore) -> None:
    """Write `user_component`: one row per user, with `place` ranking members of the largest component first."""
    members = rank_members(with_component_sizes(_find_components(users, transfers)))
    columns = ["id AS user_id", "component AS component_id", "component_size", "place"]
    store.commit({"user_component": members.selectExpr(*columns)})


def find_suspects(users: DataFrame, transfers: DataFrame, store: TableStore) -> None:
    """Write the users who share a component with a fraudster to `suspect`, and those fraudsters to `confirmed`."""
    members = find_partially_flagged_components(
        _find_components(users, transfers), "confirmed"
    )
    columns = [
        "id AS user_id",
        "component AS component_id",
        "component_size",
        "flagged AS confirmed_users",
    ]
    store.commit(
        {
            "suspect": members.where("NOT confirmed").selectExpr(*columns),
            "confirmed": members.where("confirmed").selectExpr(*columns),
        }
    )
