"""Customer reports from call records. Each takes a `load_table` function that returns a cleaned table by name.

Calls are keyed by phone number, and several customers may share a number, so calls are aggregated per pair of
numbers before joining to customers.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from hopweave.operators.dedup import union_all
from hopweave.operators.joins import (
    co_member_pairs,
    semi_join,
    links_within_groups,
    skew_join,
    tiled_join,
    with_counts,
)
from hopweave.operators.ranking import top_fraction
from hopweave.plans.staging import checkpoint
from hopweave.sources.csv_exports import CsvLayout
from hopweave.sources.files import TableLoader

TELECOM_TABLES = {
    "customers": CsvLayout("customer_id, phone_number, churned int"),
    "family_plans": CsvLayout("family_plan_id, plan_id, members"),
    "customer_calls": CsvLayout(
        "source_number, target_number, call_duration int, call_time timestamp",
        key_fields=0,
    ),
    "customer_support": CsvLayout(
        "ticket_id, customer_id, issue_type, escalated boolean"
    ),
}


def _count_calls(load_table: TableLoader) -> DataFrame:
    calls = load_table("customer_calls").selectExpr(
        "source_number AS src", "target_number AS dst"
    )
    return calls.groupBy("src", "dst").agg(count("*").alias("calls"))


def summarize_churn_contacts(load_table: TableLoader) -> DataFrame:
    """Count each active customer's calls to and from churned customers."""
    customers = load_table("customers")
    churned = (
        customers.where("churned = 1")
        .groupBy(expr("phone_number AS other"))
        .agg(count("*").alias("leavers"))
    )
    bidirectional_calls = _count_calls(load_table).selectExpr(
        "stack(2, src, dst, calls, 0L, dst, src, 0L, calls) AS (phone_number, other, made, taken)"
    )
    contacts = skew_join(bidirectional_calls, churned, "other").groupBy("phone_number")
    totals = contacts.agg(
        expr("sum(made * leavers) AS outgoing"),
        expr("sum(taken * leavers) AS incoming"),
    )
    return skew_join(customers.where("churned = 0"), totals, "phone_number").selectExpr(
        "customer_id", "outgoing", "incoming", "outgoing + incoming AS churned_calls"
    )


def get_top_caller_tickets(load_table: TableLoader, share: Fraction) -> DataFrame:
    """Return the tickets of customers whose number is in the top `share` of numbers by calls made to customers."""
    customers = load_table("customers")
    phone_numbers = customers.select("phone_number").dropna().distinct()
    outgoing = semi_join(
        _count_calls(load_table), "dst", phone_numbers, "phone_number"
    ).groupBy(expr("src AS phone_number"))
    activity = with_counts(
        phone_numbers, outgoing.agg(F.sum("calls").alias("call_count")), "phone_number"
    )
    top_callers = top_fraction(activity, share, [desc("call_count"), "phone_number"])
    return skew_join(
        load_table("customer_support"),
        skew_join(customers, top_callers, "phone_number"),
        "customer_id",
    ).select("ticket_id", "customer_id", "phone_number", "call_count", "issue_type")


def find_escalated_pairs(load_table: TableLoader) -> DataFrame:
    """Return pairs of customers with escalated tickets who called the same customer number or each other."""
    customers = load_table("customers")
    escalated_ids = (
        load_table("customer_support")
        .where("escalated")
        .select("customer_id")
        .distinct()
    )
    escalated_customers = checkpoint(
        semi_join(customers, "customer_id", escalated_ids).select(
            "customer_id", "phone_number"
        )
    )
    calls_to_customers = semi_join(
        _count_calls(load_table),
        "dst",
        customers.select("phone_number").distinct(),
        "phone_number",
    )
    calls = checkpoint(
        tiled_join(
            checkpoint(calls_to_customers),
            escalated_customers.toDF("customer", "src"),
            ["src"],
        )
    )

    common_contacts = co_member_pairs(
        calls.select("dst", "customer"), group="dst", member="customer"
    )
    # When two customers share a number, its self-calls match in both directions. Keep one to avoid double counting.
    direct_calls = tiled_join(
        calls, escalated_customers.toDF("callee", "dst"), ["dst"]
    ).where("src != dst OR customer < callee")
    edge_dfs = [
        common_contacts.selectExpr(
            "customer_a", "customer_b", "1L AS common", "0L AS calls"
        ),
        direct_calls.selectExpr(
            "least(customer, callee) AS customer_a",
            "greatest(customer, callee) AS customer_b",
            "0L AS common",
            "calls",
        ),
    ]
    pairs = union_all(edge_dfs).groupBy("customer_a", "customer_b")
    return pairs.agg(
        F.sum("common").alias("common_numbers"), F.sum("calls").alias("direct_calls")
    )


def summarize_family_plan_calls(load_table: TableLoader) -> DataFrame:
    """Count each family plan's members, internal calls, and members who call no other member."""
    plans = load_table("family_plans")
    plan_members = plans.selectExpr(
        "family_plan_id", "explode(array_distinct(split(members, ','))) AS customer_id"
    )
    plan_numbers = checkpoint(
        skew_join(plan_members, load_table("customers"), "customer_id")
        .groupBy(expr("family_plan_id AS group"), expr("phone_number AS member"))
        .agg(count("*").alias("holders"))
    )
    internal_calls = links_within_groups(_count_calls(load_table), plan_numbers)
    callers = internal_calls.groupBy("group", "src", "src_holders").agg(
        expr("sum(calls * (dst_holders - int(src = dst))) AS calls_each")
    )
    activity = (
        callers.where("calls_each > 0")
        .groupBy("group")
        .agg(
            expr("sum(src_holders * calls_each) AS internal_calls"),
            expr("sum(src_holders) AS callers"),
        )
    )
    totals = (
        plan_numbers.groupBy("group")
        .agg(F.sum("holders").alias("members"))
        .join(activity, "group", "left")
    )
    return with_counts(
        plans.selectExpr("family_plan_id AS group"), totals, "group"
    ).selectExpr(
        "group AS family_plan_id",
        "members",
        "internal_calls",
        "members - callers AS silent_members",
        "internal_calls = 0 AS no_internal_calls",
    )
