"""Skew tests with a single hub vertex, sized so that enumerating the pairs through it would yield billions of rows."""

import pytest

from hopweave import PropertyGraph
from hopweave.domains.cloud.privileges import BlastRadius
from hopweave.domains.endpoints.detections import detect_attack_chains
from hopweave.domains.packages.dependencies import dependents
from hopweave.domains.packages.releases import trace_failure_lineage
from hopweave.domains.payments.rings import find_shared_card_pairs
from hopweave.domains.vulnerabilities.findings import compute_neighbour_risk
from hopweave.graph.reach_sets import STARTS_PER_BLOCK
from tests.helpers import most_rows_made, rows

HUB_DEGREE = 60_000


def test_blast_radius_with_shared_role_that_can_assume_all_roles(spark):
    ids = spark.range(HUB_DEGREE)
    graph = (
        PropertyGraph()
        .add_vertices("Role", ids, "id")
        .add_vertices(
            "Resource",
            ids.selectExpr("id", "'pii' AS sensitivity", "lpad(id, 5, '0') AS name"),
            "id",
        )
        .add_edges(
            "CAN_ASSUME",
            ids.selectExpr("0L AS a", "id AS b"),
            ("Role", "a"),
            ("Role", "b"),
        )
        .add_edges(
            "ALLOWS_ACCESS_TO",
            ids.selectExpr("id AS a", "id AS b"),
            ("Role", "a"),
            ("Resource", "b"),
        )
    )
    blast_radius = BlastRadius(graph, ids.selectExpr("id AS holder", "0L AS role_id"))
    result_df = blast_radius.with_samples(blast_radius.sizes())
    assert rows(result_df.groupBy("resources", "sample_resources").count()) == [
        (HUB_DEGREE, [f"0000{n}" for n in range(5)], HUB_DEGREE)
    ]


def test_attack_chains_with_all_events_on_one_device(spark):
    events = spark.range(3 * HUB_DEGREE).selectExpr(
        "string(id) AS event_id",
        f"array('authentication', 'process', 'resource_access')[id div {HUB_DEGREE}] AS event_class",
        "timestamp_seconds(id) AS event_time",
        "'device' AS device_id",
        "string(id % 7) AS user_id",
        "false AS is_admin",
        "'ncat.exe' AS process_name",
        "'vault' AS resource_id",
        "'high' AS criticality",
    )
    assert rows(detect_attack_chains(events).groupBy("chains", "users").count()) == [
        (HUB_DEGREE**2, 7, HUB_DEGREE)
    ]


def test_shared_card_pairs_with_skewed_card_and_payee(spark):
    cards = f"transform(sequence(0L, if(id = 0, {HUB_DEGREE}, 0)), card -> struct(card AS card_id)) AS cards"
    users = spark.range(HUB_DEGREE).selectExpr("id AS user_id", cards)
    transfers = spark.range(1, HUB_DEGREE).selectExpr(
        "id AS from_user_id", "0L AS to_user_id"
    )
    assert rows(
        find_shared_card_pairs(users, transfers).groupBy("shared_cards").count()
    ) == [(1, HUB_DEGREE - 1)]


def test_neighbour_risk_with_all_machines_in_one_subnet(spark):
    machines = spark.range(HUB_DEGREE).selectExpr(
        "id AS vm_instance_id", "1L AS subnet_id"
    )
    findings = machines.selectExpr(
        "*",
        "string(vm_instance_id) AS cve_id",
        "timestamp_seconds(2e9) AS last_observed_at",
    )
    result_df = compute_neighbour_risk(findings, machines, after="2025-01-01")
    assert rows(
        result_df.groupBy("risky_peers", "peer_findings", "peer_cves").count()
    ) == [(*[HUB_DEGREE - 1] * 3, HUB_DEGREE)]


def hub_registry(spark, width: int = HUB_DEGREE, own_dependencies: bool = False):
    """Build a registry in which every `user` package depends on the hub, which depends on every `lib` package.

    Builds fail for all `user` packages and for one library.
    """
    direct_dep = ", 'lib' || id" if own_dependencies else ""
    spokes = f"stack(2, 'user' || id, array('hub'{direct_dep}), 'lib' || id, NULL) AS (package_name, dependencies)"
    hub = spark.range(width).selectExpr("'hub'", "collect_list('lib' || id)")
    status = "if(package_name LIKE 'user%' OR package_name = 'lib7', 'failure', 'success') AS status"
    builds = f"array(struct(1L AS build_id, {status}, timestamp(NULL) AS start_time)) AS builds"
    return (
        spark.range(width)
        .selectExpr(spokes)
        .union(hub)
        .selectExpr("*", "'package' AS kind", builds)
    )


@pytest.mark.parametrize(
    ("width", "own_dependencies"), [(HUB_DEGREE, False), (15_000, True)]
)
def test_counts_dependents_through_hub_without_enumerating_pairs(
    spark, width, own_dependencies
):
    with most_rows_made(spark) as get_max_rows:
        counts = dependents(hub_registry(spark, width, own_dependencies), max_hops=6)
        actual = rows(
            counts.groupBy("farthest", "direct_dependents", "all_dependents").count()
        )
    assert actual == [
        (0, 0, 0, width),
        (1, width, width, 1),
        (2, 1 + own_dependencies, width + 1, width),
    ]
    assert get_max_rows() < (
        1.2 * width**2 / STARTS_PER_BLOCK if own_dependencies else 3 * width
    )


def test_failure_lineage_through_hub_skips_healthy_dependencies(spark):
    with most_rows_made(spark) as get_max_rows:
        result_df = trace_failure_lineage(hub_registry(spark), max_hops=6)
        assert rows(result_df.groupBy("dependency", "min_hops", "paths").count()) == [
            ("lib7", 2, 1, HUB_DEGREE)
        ]
    assert get_max_rows() < 5 * HUB_DEGREE
