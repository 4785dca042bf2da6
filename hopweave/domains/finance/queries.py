"""Banking jobs and reports over `finance_feed`."""

from pyspark.sql import Column, DataFrame, SparkSession

from hopweave.domains.finance import (
    ingest,
    live_catalog,
    live_totals,
    money_trails,
    reports,
)
from hopweave.domains.finance.graph import build_banking_graph, count_graph_elements
from hopweave.domains.finance.messages import RECORD_TYPES
from hopweave.graph.model import PropertyGraph
from hopweave.plans.staging import scratch_path
from hopweave.sinks.catalog import create_scratch_namespace
from hopweave.sinks.store import TableStore
from hopweave.sources.files import read_table, table_path
from hopweave.streaming.feeds import stream_files


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "finance_feed")


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_files(
        spark,
        table_path(data_dir, "finance_feed"),
        "feed_offset bigint, phase string, payload string",
    )


def _build_loan_graph(spark: SparkSession, data_dir: str) -> PropertyGraph:
    labels = ["PersonOwnAccount", "AccountTransferAccount", "LoanDepositAccount"]
    return build_banking_graph(
        _read_feed(spark, data_dir), labels, ["amount", "createTime"]
    )


def _is_large_in_2022() -> Column:
    return money_trails.is_large_in_period(1_000_000, "2022-01-01", "2023-01-01")


def finance_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into typed tables and return the routing result for each message.

    One row per message, with its label or dead-letter reason. Late and duplicate messages are retained.
    """
    store = TableStore.scratch(spark, "banking")
    ingest.start_ingest_stream(
        _read_feed_stream(spark, data_dir), store
    ).awaitTermination()
    return ingest.deliveries(store)


def finance_live_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into one catalog table per label and profile field completeness.

    One row per table and field, with the table's row count and the field's non-null and distinct counts. Redeliveries
    and corrections count as separate rows.
    """
    namespace = create_scratch_namespace(spark, "banking")
    root = scratch_path(spark, "banking")
    live_catalog.start_catalog_streams(
        _read_feed_stream(spark, data_dir), namespace, root
    ).wait()
    return live_catalog.profile_fields(spark, namespace)


def finance_snapshot_then_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot, stream incremental updates into the same tables, and count graph elements after each phase.

    One row per label. An edge is counted only after both its vertices have arrived, so it may appear only in the
    final count.
    """
    store = TableStore.scratch(spark, "banking")

    def count_elements(phase: str) -> DataFrame:
        return count_graph_elements(store).withColumnsRenamed(
            {"elements": f"{phase}_count", "blocked": f"{phase}_blocked"}
        )

    ingest.load_snapshot(_read_feed(spark, data_dir).where("phase = 'snapshot'"), store)
    snapshot_counts = count_elements("snapshot")
    ingest.start_ingest_stream(
        _read_feed_stream(spark, data_dir).where("phase != 'snapshot'"), store
    ).awaitTermination()
    return snapshot_counts.join(count_elements("final"), ["label", "kind"]).select(
        "label",
        "kind",
        "snapshot_count",
        "final_count",
        "snapshot_blocked",
        "final_blocked",
    )


def finance_live_transfer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate each account's 2022 and 2023 transfers from the streaming feed.

    One row per account, with the count, sum and maximum of its outgoing and incoming transfers. Redelivered transfers
    are deduplicated.
    """
    store = TableStore.scratch(spark, "transfer_totals")
    live_totals.start_totals_stream(
        _read_feed_stream(spark, data_dir), store, start="2022-01-01", end="2024-01-01"
    ).awaitTermination()
    return live_totals.read_current_totals(store)


def finance_account_type_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate 2022 transfer volume by sender account type.

    Amounts are summed as exact decimals. Transfers with a null amount are counted but excluded from sums and averages.
    """
    graph = build_banking_graph(
        _read_feed(spark, data_dir),
        ["AccountTransferAccount"],
        ["accountType", "amount", "createTime"],
    )
    return reports.aggregate_flows_by_account_type(
        graph, start="2022-01-01", end="2023-01-01"
    )


def finance_transfer_loan_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths of large transfers that moved loan funds to personal accounts in 2022.

    Detects a money laundering pattern: a loan deposit of at least one million, forwarded through up to three transfers
    that meet the same threshold. One row per deposit, path and ownership.
    """
    return money_trails.find_loan_paths(
        _build_loan_graph(spark, data_dir), _is_large_in_2022()
    )


def finance_loan_funds_gathered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate large 2022 loan deposits in the accounts upstream of each person.

    One row per person and account up to three large transfers upstream. Each account's deposits are counted once,
    regardless of the number of paths.
    """
    return money_trails.aggregate_upstream_loan_deposits(
        _build_loan_graph(spark, data_dir), _is_large_in_2022()
    )


def finance_fund_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the possible paths of each person's funds through time-ordered transfers in 2022 and 2023.

    Funds can leave an account only after they arrive. One row per person and sequence of up to four accounts, with the
    earliest possible arrival time.
    """
    graph = build_banking_graph(
        _read_feed(spark, data_dir),
        ["PersonOwnAccount", "AccountTransferAccount"],
        ["createTime"],
    )
    return money_trails.trace_funds(graph, start="2022-01-01", end="2024-01-01")


def finance_loan_diversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths of up to four time-ordered transfers from borrower accounts to blocked accounts.

    One row per sequence of distinct accounts, with the earliest possible arrival time.
    """
    labels = ["LoanDepositAccount", "AccountTransferAccount"]
    graph = build_banking_graph(
        _read_feed(spark, data_dir), labels, ["createTime", "isBlocked"]
    )
    return money_trails.find_loan_diversions(graph, max_transfers=4)


def finance_transfer_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find triangles of accounts in the transfer graph.

    Circular transfers artificially inflate turnover. One row per triangle, with the number of cycles in either
    direction; parallel transfers are counted separately.
    """
    return money_trails.find_transfer_triangles(
        build_banking_graph(_read_feed(spark, data_dir), ["AccountTransferAccount"], [])
    )


def finance_account_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how densely each account's counterparties are connected to each other.

    Funds that fan out to intermediaries and back in form squares, while transfers within a clique form triangles.
    One row per account with at least one counterparty; transfers are treated as undirected.
    """
    return money_trails.compute_account_cohesion(
        build_banking_graph(_read_feed(spark, data_dir), ["AccountTransferAccount"], [])
    )


def finance_loan_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans repaid by an account that received a transfer from the borrower.

    A loan serviced from its own proceeds looks healthier than it is. One row per deposit, transfer and repayment,
    regardless of chronological order.
    """
    labels = ["LoanDepositAccount", "AccountTransferAccount", "AccountRepayLoan"]
    return money_trails.find_loan_round_trips(
        build_banking_graph(_read_feed(spark, data_dir), labels, ["amount"])
    )


def finance_blocked_medium_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers from personal accounts to accounts with a sign-in from a blocked device or address.

    These payee accounts are likely controlled by fraudsters, so the payers may be victims. One row per ownership,
    transfer and sign-in.
    """
    labels = ["PersonOwnAccount", "AccountTransferAccount", "MediumSignInAccount"]
    graph = build_banking_graph(
        _read_feed(spark, data_dir), labels, ["isBlocked", "amount"]
    )
    return money_trails.find_payments_to_blocked_media(graph)


def finance_owner_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paths, including edges, for company transfers and for loan repayments by people born after 1998-01-01.

    One row per path of owner, ownership, account, payment and payee.
    """
    labels = [
        "CompanyOwnAccount",
        "PersonOwnAccount",
        "AccountTransferAccount",
        "AccountRepayLoan",
    ]
    graph = build_banking_graph(
        _read_feed(spark, data_dir), labels, ["birthday", "amount", "createTime"]
    )
    return reports.find_owner_paths(graph, born_after="1998-01-01")


def finance_investment_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten investors by weighted share of loan deposits.

    Each path runs from a person through a company and its account to a loan deposit, which is weighted by the
    person's stake.
    """
    labels = ["PersonInvestCompany", "CompanyOwnAccount", "LoanDepositAccount"]
    return reports.rank_investors(
        build_banking_graph(
            _read_feed(spark, data_dir), labels, ["personName", "ratio", "amount"]
        ),
        k=10,
    )


def finance_pathway_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loan funding paths of companies that people invest in, with all investor and loan attributes.

    One row per pair of an ownership path and a funding path that end at the same account.
    """
    labels = ["PersonInvestCompany", "CompanyOwnAccount", "LoanDepositAccount"]
    attributes = [
        "createTime",
        *RECORD_TYPES["Person"].attributes,
        *RECORD_TYPES["Loan"].attributes,
        "ratio",
        "amount",
    ]
    return reports.find_investment_paths(
        build_banking_graph(_read_feed(spark, data_dir), labels, attributes)
    )


def finance_top_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by outstanding balance of the loans deposited into their accounts."""
    labels = ["CompanyOwnAccount", "LoanDepositAccount"]
    return reports.rank_borrowers(
        build_banking_graph(
            _read_feed(spark, data_dir), labels, ["companyName", "balance"]
        ),
        k=10,
    )


def finance_blocked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return currently blocked accounts with their transfer counts."""
    graph = build_banking_graph(
        _read_feed(spark, data_dir),
        ["AccountTransferAccount"],
        ["isBlocked", "accountType"],
    )
    return reports.summarize_blocked_accounts(graph)
