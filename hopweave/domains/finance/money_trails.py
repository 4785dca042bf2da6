"""Trace funds across multi-hop transfers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from hopweave.functions.elements import format_path
from hopweave.functions.times import in_time_range, strictly_between
from hopweave.graph.cohesion import compute_cohesion_metrics
from hopweave.graph.match import Match
from hopweave.graph.model import PropertyGraph
from hopweave.graph.paths import paths, reach, temporal_paths
from hopweave.graph.triangles import triangle_cycles
from hopweave.operators.joins import tiled_join
from hopweave.plans.staging import checkpoint

MAX_TRANSFERS = 3


def is_large_in_period(min_amount: float, start: str, end: str) -> Column:
    """Return a predicate for transfers or deposits of at least `min_amount` made strictly between `start` and `end`."""
    return (col("amount") >= min_amount) & strictly_between("createTime", start, end)


def _get_account_ownerships(graph: PropertyGraph) -> DataFrame:
    ownerships = graph.edges("PersonOwnAccount")
    return checkpoint(
        ownerships.selectExpr(
            "id AS ownership_id", "src AS person_id", "dst AS account_id"
        )
    )


def trace_funds(graph: PropertyGraph, start: str, end: str) -> DataFrame:
    """Find time-ordered transfer paths along which funds may have left each person's accounts."""
    owners = _get_account_ownerships(graph).select("person_id", "account_id").distinct()
    transfers = graph.edges("AccountTransferAccount").where(
        in_time_range("createTime", start, end)
    )
    transfer_paths = temporal_paths(
        owners.selectExpr("account_id AS id"),
        transfers.withColumnRenamed("createTime", "time"),
        MAX_TRANSFERS,
    )
    return tiled_join(
        checkpoint(transfer_paths), owners.toDF("person_id", "start"), ["start"]
    ).select(
        "person_id",
        format_path("vertices").alias("path"),
        "hops",
        col("end").alias("end_account_id"),
        "arrived_at",
    )


def find_loan_diversions(graph: PropertyGraph, max_transfers: int) -> DataFrame:
    """Find time-ordered transfer paths from an account that ever received a loan to a blocked account."""
    funded = graph.edges("LoanDepositAccount").selectExpr("dst AS id")
    transfers = graph.edges("AccountTransferAccount").withColumnRenamed(
        "createTime", "time"
    )
    diversions = temporal_paths(
        funded,
        transfers,
        max_transfers,
        targets=graph.vertices("Account").where("isBlocked"),
    )
    return diversions.withColumn("path", format_path("vertices")).selectExpr(
        "path",
        "start AS funded_account_id",
        "end AS blocked_account_id",
        "hops",
        "arrived_at",
    )


def find_loan_paths(graph: PropertyGraph, edge_filter: Column) -> DataFrame:
    """Find all paths of a loan deposit and transfers to a person's account where every edge matches `edge_filter`."""
    owners = _get_account_ownerships(graph)
    deposits = graph.edges("LoanDepositAccount").where(edge_filter)
    deposits = checkpoint(
        deposits.selectExpr("id AS deposit_id", "src AS loan_id", "dst AS other_id")
    )
    transfer_paths = paths(
        deposits.selectExpr("other_id AS id").distinct(),
        graph.edges("AccountTransferAccount")
        .where(edge_filter)
        .withColumnRenamed("id", "edge"),
        MAX_TRANSFERS,
        unique="edge",
        targets=owners.selectExpr("account_id AS id"),
    )
    transfer_paths = checkpoint(
        transfer_paths.selectExpr(
            "start AS other_id", "end AS account_id", "edges", "hops"
        )
    )
    paths_with_owners = checkpoint(tiled_join(transfer_paths, owners, ["account_id"]))
    return tiled_join(paths_with_owners, deposits, ["other_id"]).select(
        "ownership_id",
        "deposit_id",
        format_path("edges").alias("transfer_ids"),
        "person_id",
        "account_id",
        "other_id",
        "loan_id",
        "hops",
    )


def aggregate_upstream_loan_deposits(
    graph: PropertyGraph, edge_filter: Column
) -> DataFrame:
    """Aggregate loan deposits per person and upstream account, using deposits and transfers matching `edge_filter`."""
    deposits = (
        graph.edges("LoanDepositAccount").where(edge_filter).groupBy(expr("dst AS id"))
    )
    deposit_totals = deposits.agg(
        count("*").alias("deposits"),
        expr(
            "cast(sum(cast(amount AS decimal(38,18))) AS decimal(18,2)) AS deposit_amount"
        ),
    )
    reachable = reach(
        deposit_totals,
        graph.edges("AccountTransferAccount").where(edge_filter),
        MAX_TRANSFERS,
    )
    return (
        tiled_join(
            reachable.withColumnRenamed("end", "account_id"),
            _get_account_ownerships(graph),
            ["account_id"],
        )
        .groupBy("person_id", expr("start AS other_id"), "deposits", "deposit_amount")
        .agg(F.min("hops").alias("min_hops"))
        .select("person_id", "other_id", "min_hops", "deposits", "deposit_amount")
    )


def find_transfer_triangles(graph: PropertyGraph) -> DataFrame:
    """Find all triangles of accounts connected by transfers, with the number of cycles in each direction."""
    return triangle_cycles(graph.edges("AccountTransferAccount")).toDF(
        "account_a",
        "account_b",
        "account_c",
        "transfers",
        "forward_cycles",
        "backward_cycles",
    )


def compute_account_cohesion(graph: PropertyGraph) -> DataFrame:
    """Compute triangle and 4-cycle metrics for each account that has transfer partners."""
    metrics = compute_cohesion_metrics(graph.edges("AccountTransferAccount"))
    return metrics.withColumnsRenamed({"id": "account_id", "neighbours": "partners"})


def find_loan_round_trips(graph: PropertyGraph) -> DataFrame:
    """Find all cycles of a loan deposit, a transfer to another account, and that account repaying the same loan."""
    deposits = Match.start(graph, "Loan", "loan").out(
        "LoanDepositAccount", "borrower", edge="deposit"
    )
    transfers = deposits.out(
        "AccountTransferAccount",
        "payer",
        edge="transfer",
        where="payer.id != borrower.id",
    )
    return transfers.out("AccountRepayLoan", "loan", edge="repayment").select(
        deposit_id="deposit.id",
        transfer_id="transfer.id",
        repayment_id="repayment.id",
        loan_id="loan.id",
        borrower_id="borrower.id",
        payer_id="payer.id",
        repaid="repayment.amount",
    )


def find_payments_to_blocked_media(graph: PropertyGraph) -> DataFrame:
    """Find all paths from a person, via their account and a transfer, to an account a blocked medium signed in to."""
    ownerships = Match.start(graph, "Person", "person").out(
        "PersonOwnAccount", "account", edge="owns"
    )
    transfers = ownerships.out("AccountTransferAccount", "payee", edge="transfer")
    return transfers.into(
        "MediumSignInAccount", "medium", edge="sign_in", only="medium.isBlocked"
    ).select(
        ownership_id="owns.id",
        transfer_id="transfer.id",
        sign_in_id="sign_in.id",
        person_id="person.id",
        payee_id="payee.id",
        medium_id="medium.id",
        amount="transfer.amount",
    )
