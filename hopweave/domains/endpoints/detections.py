"""Temporal pattern detection over endpoint events.

Self-joining events to all earlier events on the same device would be quadratic for high-volume devices. Each detection
instead uses a single ordered scan of a device's timeline, which `with_running` distributes across many tasks.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when

from hopweave.operators.dedup import union_all
from hopweave.operators.ordered import (
    running_count,
    running_max,
    running_min,
    running_sum,
    with_running,
)
from hopweave.plans.staging import checkpoint

ATTACK_TOOLS = ("mimikatz.exe", "ncat.exe", "psexec.exe", "impacket")
CRITICAL_LEVELS = ("critical", "high")


def _classify_events(
    events: DataFrame, rules: Mapping[str, Column], *columns: str
) -> DataFrame:
    """Return deduplicated events that have a time and device and match a rule, tagged by `kind` in a single scan."""
    kind = coalesce(*[when(condition, name) for name, condition in rules.items()])
    matched = events.where("device_id IS NOT NULL AND event_time IS NOT NULL").where(
        reduce(or_, rules.values())
    )
    return matched.select(
        "event_id", "device_id", "event_time", kind.alias("kind"), *columns
    ).distinct()


def _is_event_class(event_class: str) -> Column:
    return col("event_class") == event_class


def _is_critical_access() -> Column:
    return (
        _is_event_class("resource_access")
        & col("criticality").isin(*CRITICAL_LEVELS)
        & col("resource_id").isNotNull()
    )


def detect_attack_chains(events: DataFrame) -> DataFrame:
    """Find critical resource accesses that follow a non-admin login and then an attack tool run on the same device."""
    rules = {
        "login": _is_event_class("authentication")
        & expr("user_id IS NOT NULL AND NOT is_admin"),
        "tool": _is_event_class("process") & col("process_name").isin(*ATTACK_TOOLS),
        "access": _is_critical_access(),
    }
    chain_events = checkpoint(_classify_events(events, rules, "user_id", "resource_id"))
    # Counting only each user's first login on a device gives a running count of distinct users.
    first_logins = (
        chain_events.where("kind = 'login'")
        .groupBy("device_id", "user_id")
        .agg(F.min("event_time").alias("event_time"), lit("new_user").alias("kind"))
    )
    timeline = union_all([chain_events, first_logins])
    # On timestamp ties, later steps of a chain sort first, so each step only counts strictly earlier events.
    running_stats = with_running(
        timeline,
        {
            "logins": running_count("kind = 'login'"),
            "users": running_count("kind = 'new_user'"),
            "first_login": running_min("if(kind = 'login', event_time, NULL)"),
        },
        {
            "chains": running_sum("if(kind = 'tool', logins, 0)"),
            "chain_users": running_max("if(kind = 'tool', users, NULL)"),
            "last_tool_run": running_max("if(kind = 'tool', event_time, NULL)"),
        },
        order=[
            "event_time",
            expr("CASE kind WHEN 'access' THEN 0 WHEN 'tool' THEN 1 ELSE 2 END"),
            "event_id",
            "user_id",
        ],
        by=["device_id"],
    )
    return running_stats.where("kind = 'access' AND chains > 0").selectExpr(
        "event_id",
        "device_id",
        "resource_id",
        "event_time AS access_time",
        "chains",
        "chain_users AS users",
        "first_login",
        "last_tool_run",
    )


def detect_lateral_movement(events: DataFrame) -> DataFrame:
    """Find network flows to another device that later accesses a critical resource, with the first such access."""
    rules = {
        "move": _is_event_class("network_flow") & expr("dst_device_id != device_id"),
        "access": _is_critical_access(),
    }
    timeline = _classify_events(
        events, rules, "dst_device_id", "resource_id"
    ).selectExpr(
        "event_id",
        "event_time",
        "resource_id",
        "kind = 'access' AS is_access",
        "if(kind = 'move', device_id, NULL) AS attacker",
        "if(kind = 'move', dst_device_id, device_id) AS victim",
    )
    # Scan in descending time order. On timestamp ties, flows sort first, so they only count strictly later accesses.
    running_stats = with_running(
        timeline,
        {
            "later_accesses": running_count("is_access"),
            "next_access": running_min(
                "if(is_access, struct(event_time, event_id, resource_id), NULL)"
            ),
        },
        order=[desc("event_time"), "is_access", "event_id"],
        by=["victim"],
    )
    return running_stats.where("NOT is_access AND later_accesses > 0").selectExpr(
        "event_id",
        "attacker",
        "victim",
        "event_time AS flow_time",
        "later_accesses",
        "next_access.event_time AS first_access_time",
        "next_access.resource_id AS first_resource_id",
    )


def detect_privilege_escalations(events: DataFrame) -> DataFrame:
    """Find successful privilege escalations by non-admin users."""
    escalations = events.where(
        "event_class = 'privilege_escalation' AND outcome = 'success' AND is_admin = false"
    )
    attributed = escalations.where("user_id IS NOT NULL AND device_id IS NOT NULL")
    return attributed.select(
        "event_id", "user_id", "device_id", "escalation_type", "event_time"
    ).distinct()
