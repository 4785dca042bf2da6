"""Reports on internet gateway access grants and access logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from hopweave.functions.times import timestamp_literal
from hopweave.graph.match import Match
from hopweave.graph.model import PropertyGraph
from hopweave.operators.ordered import number_rows
from hopweave.operators.ranking import top_k


def get_grants(graph: PropertyGraph, level: str) -> DataFrame:
    """Return all grants at the given access level, with user and gateway details."""
    grants = Match.start(graph, "User", "u").out(
        "ACCESS", "gw", edge="access", where=col("access.level") == level
    )
    return grants.select(
        "u.id AS user_id",
        "u.username",
        "u.account_status",
        "access.granted_at",
        "gw.id AS internet_gateway_id",
        "gw.name AS gateway_name",
        "gw.region",
    )


def get_access_history(graph: PropertyGraph, after: str) -> DataFrame:
    """Return access records after the given timestamp; `recency` is the row number per user, newest first."""
    accesses = graph.edges("ACCESS_RECORD").where(
        col("access_time") > timestamp_literal(after)
    )
    access_log = accesses.selectExpr(
        "id AS log_id", "src AS user_id", "dst AS internet_gateway_id", "access_time"
    )
    return number_rows(
        access_log, "recency", order=[desc("access_time"), "log_id"], by=["user_id"]
    )


def rank_users_by_access_count(
    graph: PropertyGraph, first: str, last: str, k: int
) -> DataFrame:
    """Return the top `k` users by access count between `first` and `last`, inclusive."""
    in_period = col("edge.access_time").between(
        timestamp_literal(first), timestamp_literal(last)
    )
    users = Match.start(graph, "User", "u").degree(
        "ACCESS_RECORD", "out", "access_count", where=in_period
    )
    counts = users.select("u.id AS user_id", "u.username", "access_count")
    ranked = top_k(counts, k, [desc("access_count"), "user_id"])
    return ranked.select("user_id", "place", "username", "access_count")


def count_accesses_by_region(graph: PropertyGraph) -> DataFrame:
    """Return the gateway count, total accesses and maximum accesses per gateway for each region."""
    gateways = Match.start(graph, "InternetGateway", "gw").degree(
        "ACCESS_RECORD", "in", "accesses"
    )
    return gateways.rows.groupBy("gw.region").agg(
        count("*").alias("gateways"),
        F.sum("accesses").alias("access_count"),
        F.max("accesses").alias("max_gateway_count"),
    )
