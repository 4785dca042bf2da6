"""Reports on owners, investors and account types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from hopweave.functions.elements import format_path
from hopweave.functions.times import in_time_range
from hopweave.graph.match import Match
from hopweave.graph.model import PropertyGraph
from hopweave.operators.joins import skew_join, tiled_join
from hopweave.operators.ranking import scalar_aggregate, top_k
from hopweave.plans.staging import checkpoint


def aggregate_flows_by_account_type(
    graph: PropertyGraph, start: str, end: str
) -> DataFrame:
    """Aggregate transfers from `start` until `end` by sender account type, regardless of destination."""
    transfers = graph.edge_rows("AccountTransferAccount").where(
        in_time_range("createTime", start, end)
    )
    sender_totals = (
        transfers.withColumn("amount", col("amount").cast("decimal(18,2)"))
        .groupBy(expr("src AS id"))
        .agg(
            count("*").alias("transfers"),
            count("amount").alias("amounts"),
            F.sum("amount").alias("total"),
            F.max("amount").alias("largest"),
        )
    )
    return (
        sender_totals.join(graph.vertices("Account"), "id")
        .groupBy(expr("accountType AS account_type"))
        .agg(
            count("*").alias("active_accounts"),
            F.sum("transfers").alias("tx_count"),
            expr("cast(sum(total) AS decimal(18,2)) AS total_amount"),
            expr(
                "cast(try_divide(cast(sum(total) AS decimal(18,2)), sum(amounts)) AS decimal(18,2)) AS avg_amount"
            ),
            F.max("largest").alias("max_amount"),
        )
    )


def find_owner_paths(graph: PropertyGraph, born_after: str) -> DataFrame:
    """Return paths for transfers from company accounts and for loan repayments by people born after `born_after`."""

    def find_payment_paths(
        pattern: str, owners: Match, ownership_label: str, payment_label: str
    ) -> DataFrame:
        payment_match = owners.out(ownership_label, "account", edge="owns").out(
            payment_label, "payee", edge="payment"
        )
        return payment_match.select(
            path=format_path(
                payment_match.path("owner", "owns", "account", "payment", "payee")
            ),
            pattern=lit(pattern),
            owner_id="owner.id",
            amount="payment.amount",
            create_time="payment.createTime",
        )

    companies = Match.start(graph, "Company", "owner")
    young_owners = Match.start(graph, "Person", "owner").where(
        col("owner.birthday") > lit(born_after).cast("date")
    )
    return find_payment_paths(
        "company_transfer", companies, "CompanyOwnAccount", "AccountTransferAccount"
    ).unionByName(
        find_payment_paths(
            "young_repayment", young_owners, "PersonOwnAccount", "AccountRepayLoan"
        )
    )


def rank_investors(graph: PropertyGraph, k: int) -> DataFrame:
    """Return the top `k` investors by weighted share of the loan deposits paid to the companies they invest in.

    Totals roll up from deposit to account, company and investor, so paths are counted without being materialized.
    """
    accounts = graph.edges("LoanDepositAccount").groupBy("dst")
    accounts = accounts.agg(
        count("*").alias("paths"), expr("coalesce(sum(amount), 0) AS total_amount")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("paths", "total_amount")]
    companies = (
        skew_join(graph.edges("CompanyOwnAccount"), accounts, "dst")
        .groupBy(expr("src AS dst"))
        .agg(*sum_exprs)
    )
    investors = checkpoint(
        skew_join(graph.edges("PersonInvestCompany"), companies, "dst")
        .groupBy(expr("src AS id"))
        .agg(
            *sum_exprs,
            expr("coalesce(sum(ratio * total_amount), 0) AS weighted_amount")
        )
    )
    ranked = top_k(
        investors.join(graph.vertices("Person"), "id"),
        k,
        [desc("weighted_amount"), "id"],
    )
    return ranked.selectExpr(
        "id AS person_id",
        "place",
        "personName AS person_name",
        "paths",
        "total_amount",
        "weighted_amount",
    ).withColumn("all_paths", scalar_aggregate(investors, "sum(paths)"))


def find_investment_paths(graph: PropertyGraph) -> DataFrame:
    """Join each path from an investor to a company account with each path from a loan to that account."""
    investment_match = Match.start(graph, "Person", "person").out(
        "PersonInvestCompany", "company", edge="stake"
    )
    ownership_match = investment_match.out("CompanyOwnAccount", "account", edge="owns")
    ownership_paths = ownership_match.select(
        "account.id AS account_id",
        "stake.ratio",
        ownership_path=format_path(
            ownership_match.path("person", "stake", "company", "owns", "account")
        ),
        investor=ownership_match.element("person", key="personId"),
    )
    funding_match = Match.start(graph, "Loan", "loan").out(
        "LoanDepositAccount", "account", edge="deposit"
    )
    funding_paths = funding_match.select(
        "account.id AS account_id",
        "deposit.amount",
        funding_path=format_path(funding_match.path("loan", "deposit", "account")),
        loan=funding_match.element("loan", key="loanId"),
    )
    return tiled_join(
        checkpoint(ownership_paths), checkpoint(funding_paths), ["account_id"]
    ).select("ownership_path", "funding_path", "investor", "loan", "ratio", "amount")


def rank_borrowers(graph: PropertyGraph, k: int) -> DataFrame:
    """Return the top `k` companies by outstanding loan balance, counted once per deposit into their accounts."""
    deposits = (
        Match.start(graph, "Loan", "loan").out("LoanDepositAccount", "account").rows
    )
    accounts = deposits.groupBy(expr("account.id AS dst")).agg(
        count("*").alias("deposits"),
        expr("sum(cast(loan.balance AS decimal(18,2))) AS balance"),
    )
    companies = skew_join(graph.edges("CompanyOwnAccount"), accounts, "dst").groupBy(
        expr("src AS id")
    )
    totals = companies.agg(
        F.sum("deposits").alias("deposits"),
        expr("coalesce(sum(balance), 0) AS balance"),
    )
    return top_k(
        totals.join(graph.vertices("Company"), "id"), k, [desc("balance"), "id"]
    ).selectExpr(
        "id AS company_id",
        "place",
        "companyName AS company_name",
        "deposits",
        "balance",
    )


def summarize_blocked_accounts(graph: PropertyGraph) -> DataFrame:
    """Count outgoing and incoming transfers for each blocked account, including accounts with no transfers."""
    blocked_accounts = Match.start(graph, "Account", "account").where(
        "account.isBlocked"
    )
    with_degrees = blocked_accounts.degree(
        "AccountTransferAccount", "out", "sent"
    ).degree("AccountTransferAccount", "in", "received")
    return with_degrees.select(
        "account.id AS account_id",
        "account.accountType AS account_type",
        "sent",
        "received",
    )
