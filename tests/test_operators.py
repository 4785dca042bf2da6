import random
from collections import Counter, defaultdict
from contextlib import ExitStack
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from hopweave.operators import dedup, distinct, joins, merge, ordered, ranking
from hopweave.operators.distinct import count_two_hop_endpoints
from hopweave.session import setting
from tests.helpers import (
    sorted_null_safe,
    largest_task_share,
    most_rows_made,
    plan,
    rows,
    values,
)

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def skewed(frame):
    """Return a DataFrame where about half of the rows share one key. Keys and amounts may be null."""
    rng = random.Random(1)
    keys = ["hot"] * 4 + ["a", "b", "z", None]
    records = [
        (row_id, rng.choice(keys), rng.choice([None, *range(9)]))
        for row_id in range(400)
    ]
    return frame("id int, key string, amount int", records)


@pytest.mark.parametrize("by", [[], ["key"]])
def test_number_rows_matches_window_row_number(skewed, by):
    order = [desc("amount"), "id"]
    expected = skewed.withColumn(
        "n", row_number().over(Window.partitionBy(*by).orderBy(*order)) + 9
    )
    assert rows(ordered.number_rows(skewed, "n", order, by, first=10)) == rows(expected)


def test_running_aggregates_match_window_functions(skewed):
    result = ordered.with_running(
        skewed,
        {
            "total": ordered.running_sum("amount"),
            "least_before": ordered.running_min("amount").before_row(),
        },
        {"peak": ordered.running_max("total % 7")},
        order=["id"],
        by=["key"],
    )
    window = Window.partitionBy("key").orderBy("id")
    expected = skewed.withColumns(
        {
            "total": F.sum("amount").over(window),
            "least_before": F.min("amount").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    ).withColumn("peak", F.max(col("total") % 7).over(window))
    assert rows(result) == rows(expected)


def test_number_rows_distributes_single_group_across_tasks(spark, configure):
    configure({"spark.sql.shuffle.partitions": "20"})
    single_group = spark.range(20_000).selectExpr("id", "least(id, 0) AS key")
    assert (
        largest_task_share(
            ordered.number_rows(single_group, "n", ["id"], by=["key"]).where("n > 0")
        )
        < 0.3
    )


def test_number_rows_handles_empty_input(frame):
    assert rows(ordered.number_rows(frame("id int"), "n", ["id"])) == []


def test_deduplicates_to_latest_or_first_row_per_key(frame):
    versions = frame(
        "value string, key string, version int",
        [("old", "a", 1), ("new", "a", 2), ("undated", "a", None)],
    )
    assert rows(dedup.latest_per_key(versions, ["key"], ["version"])) == [
        ("new", "a", 2)
    ]
    assert rows(dedup.first_per_key(versions, ["key"], ["version"])) == [
        ("undated", "a", None)
    ]


def test_duplicates_are_numbered_sequentially(frame):
    numbered = dedup.number_duplicates(
        frame("value string", [("a",)] * 250 + [(None,)] * 2), "copy"
    )
    assert rows(numbered) == sorted_null_safe(
        [("a", occurrence) for occurrence in range(1, 251)] + [(None, 1), (None, 2)]
    )


def test_top_k_and_top_fraction(spark):
    numbers = spark.range(59)
    assert rows(ranking.top_k(numbers, 3, [desc("id")], first_place=2)) == [
        (56, 3),
        (57, 2),
    ]
    assert values(
        ranking.top_fraction(numbers, Fraction(5, 100), [desc("id")]), "id"
    ) == [57, 58]


def test_smallest_k_per_group_applies_limit_before_shuffle(skewed):
    result = ranking.smallest_k_per_group(skewed, ["key"], "amount", 3, "least")
    assert dict(rows(result))["hot"] == [0, 1, 2]
    assert "WindowGroupLimit" in plan(result)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    facts = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, id, 0) AS key"
    )
    joined = (
        joins.skew_join(facts, facts.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.sum("id"), F.max("count"))
    )
    assert len(joined.collect()) == 10_000
    assert "skew=true" in plan(joined)


def test_tiled_join_matches_inner_join(skewed):
    right = skewed.where("id % 3 = 0").selectExpr("key", "amount AS other")
    assert rows(joins.tiled_join(skewed, right, ["key"], tile_rows=16)) == rows(
        skewed.join(right, "key")
    )


def test_tiled_join_distributes_hot_key_across_tasks(spark):
    left, right = (
        spark.range(300).selectExpr("least(id, 0) AS key", f"id AS {side}")
        for side in "ab"
    )
    assert (
        largest_task_share(joins.tiled_join(left, right, ["key"], tile_rows=30)) < 0.3
    )


def test_co_member_pairs(frame):
    members = frame(
        "team int, name string, age int",
        [(1, "a", 5), (1, "b", 6), (2, "a", 7), (None, "c", 8)],
    )
    assert rows(
        joins.co_member_pairs(members, "team", "name"),
        "team",
        "name_a",
        "name_b",
        "age_b",
    ) == [(1, "a", "b", 6)]


def test_links_within_groups(frame):
    rng = random.Random(2)
    links = [(rng.randrange(8), rng.randrange(8)) for _ in range(40)]
    members = {
        (rng.randrange(6), rng.choice([0, 0, rng.randrange(9)])) for _ in range(60)
    }
    members_df = frame(
        "group int, member int, badge int",
        [(*pair, 10 * pair[0] + pair[1]) for pair in members],
    )
    result = joins.links_within_groups(frame("src int, dst int", links), members_df)
    expected = [
        (g, a, b, 10 * g + a, 10 * g + b)
        for a, b in links
        for g in range(6)
        if {(g, a), (g, b)} <= members
    ]
    assert rows(
        result, "group", "src", "dst", "src_badge", "dst_badge"
    ) == sorted_null_safe(expected)


@pytest.mark.parametrize("hub_words", [3, 100])
def test_two_hop_counts(frame, monkeypatch, hub_words):
    monkeypatch.setattr(distinct, "HUB_WORDS", hub_words)
    rng = random.Random(3)

    def random_intermediate() -> int:
        return rng.choice([0, 1, rng.randrange(90), rng.randrange(90)])

    first_hop = [(rng.randrange(40), random_intermediate()) for _ in range(500)]
    second_hop = [(random_intermediate(), rng.randrange(-150, 150)) for _ in range(500)]
    endpoints = defaultdict(set)
    for src, via in first_hop:
        endpoints[src] |= {dst for start, dst in second_hop if start == via}
    result = count_two_hop_endpoints(
        frame("src int, via bigint", first_hop),
        frame("via bigint, dst bigint", second_hop),
    )
    assert dict(rows(result)) == {
        src: len(reached) for src, reached in endpoints.items() if reached
    }


def test_two_hop_counts_avoid_enumerating_pairs_with_many_hubs(spark):
    num_hubs, hub_degree = 200, 1_000
    members = spark.range(num_hubs * hub_degree)
    # Each source also has its own intermediate vertex, and no two endpoints of a hub share a bitmap.
    first_hop = members.selectExpr(
        "id AS src", f"explode(array(-1 - id % {num_hubs}, id)) AS via"
    )
    second_hop = members.selectExpr(
        f"stack(2, -1 - id % {num_hubs}, id, id, -1L) AS (via, dst)"
    )
    assert rows(
        count_two_hop_endpoints(first_hop, second_hop).groupBy("ends").count()
    ) == [(hub_degree + 1, num_hubs * hub_degree)]


def test_upsert_is_independent_of_batch_order(frame, store):
    schema = "key int, version int, value string"
    older = frame(schema, [(1, 1, "a"), (2, 2, "b")])
    newer = frame(schema, [(1, 3, "c"), (3, 4, "d")])
    for t_batch, u_batch in ((older, newer), (newer, older)):
        store.commit(append={"t": t_batch, "u": u_batch})
    in_order, out_of_order = (
        rows(store.latest(name, ["key"], ["version"])) for name in "tu"
    )
    assert in_order == out_of_order == [(1, 3, "c"), (2, 2, "b"), (3, 4, "d")]
    assert rows(merge.find_new_rows(older, newer.union(newer), ["key"])) == [
        (3, 4, "d")
    ]


def test_new_dictionary_ids_continue_from_existing_ids(frame):
    existing = frame("word string, id bigint", [("m", 7)])
    batch = frame("word string", [("z",), ("m",), ("a",), ("z",)])
    assert rows(merge.new_dictionary_entries(existing, batch, ["word"], "id")) == [
        ("a", 8),
        ("z", 9),
    ]


def test_update_where_modifies_only_matching_rows(skewed):
    updated = merge.update_where(skewed, col("key") == "a", {"amount": lit(99.0)})
    assert updated.dtypes == skewed.dtypes
    assert Counter(rows(updated)) == Counter(
        (n, key, 99 if key == "a" else amount) for n, key, amount in rows(skewed)
    )


def test_two_hop_counts_avoid_enumerating_pairs_when_sources_share_hubs(spark):
    # Each source links to two overlapping hubs, plus its own intermediate vertex with one duplicate and one new endpoint.
    num_sources = 60_000
    first_hop = spark.range(num_sources).selectExpr(
        "id AS src", "explode(array(-1, -2, id)) AS via"
    )
    second_hop = spark.range(num_sources).selectExpr(
        "stack(4, -1L, id, -2L, 2 * id, id, id, id, -1 - id) AS (via, dst)"
    )
    with most_rows_made(spark) as max_output_rows:
        assert rows(
            count_two_hop_endpoints(first_hop, second_hop).groupBy("ends").count()
        ) == [(3 * num_sources // 2 + 1, num_sources)]
    assert max_output_rows() <= 4 * num_sources


def test_two_hop_counts_avoid_enumerating_paths_through_non_hub_vertices(spark):
    num_sources = 200
    num_intermediates = 1_000
    fan_out = 50
    first_hop = spark.range(num_sources).selectExpr(
        "id AS src", "explode(sequence(4 * id, 4 * id + 99)) AS via"
    )
    second_hop = spark.range(num_intermediates * fan_out).selectExpr(
        f"id % {num_intermediates} AS via", "1000 * id AS dst"
    )
    with most_rows_made(spark) as max_output_rows:
        assert rows(
            count_two_hop_endpoints(first_hop, second_hop).groupBy("ends").count()
        ) == [(100 * fan_out, num_sources)]
    assert max_output_rows() <= num_intermediates * fan_out


@pytest.mark.parametrize(
    ("kind", "step"), [("bigint", -(1 << 40)), ("decimal(20,0)", Decimal(1 << 56))]
)
def test_two_hop_counts_are_correct_across_multiple_blocks_slices_and_batches(
    frame, monkeypatch, kind, step
):
    for name, value in {
        "HUB_WORDS": 20,
        "ENDS_PER_TILE": 150,
        "ENDS_PER_LIST": 16,
    }.items():
        monkeypatch.setattr(distinct, name, value)
    rng = random.Random(4)
    first_hop = [
        (rng.randrange(60), rng.choice([rng.randrange(3), rng.randrange(50)]))
        for _ in range(300)
    ]
    second_hop = [
        (rng.randrange(rng.choice([3, 50])), step * rng.randrange(256))
        for _ in range(700)
    ]
    endpoints = defaultdict(set)
    for src, via in first_hop:
        endpoints[src] |= {dst for start, dst in second_hop if start == via}
    result = count_two_hop_endpoints(
        frame("src int, via int", [*first_hop, (1, None)]),
        frame(f"via int, dst {kind}", [*second_hop, (1, None)]),
    )
    assert dict(rows(result)) == {
        src: len(reached) for src, reached in endpoints.items() if reached
    }


def test_two_hop_counts_support_multiple_columns_and_path_counts(frame, monkeypatch):
    for name, value in {
        "HUB_WORDS": 20,
        "ENDS_PER_TILE": 150,
        "ENDS_PER_LIST": 16,
    }.items():
        monkeypatch.setattr(distinct, name, value)
    rng = random.Random(5)

    def random_endpoint(step: int) -> int | None:
        return step * rng.randrange(200) if rng.random() < 0.7 else None

    first_hop = [
        (rng.randrange(60), rng.choice([rng.randrange(3), rng.randrange(55)]))
        for _ in range(300)
    ]
    second_hop = [
        (
            rng.randrange(rng.choice([3, 50])),
            random_endpoint(1),
            random_endpoint(1 << 40),
        )
        for _ in range(700)
    ]
    # Add sources with an endpoint in only one column, only null endpoints, no second hop, or no intermediate vertex.
    first_hop += [(60, 60), (61, 61), (62, 62), (63, 63), (64, None)]
    second_hop += [(60, 1, None), (61, None, 1), (62, None, None), (None, 1, 1)]

    def build_expected_row(source: int) -> tuple:
        intermediates = {via for src, via in first_hop if src == source} - {None}
        a, b = (
            [
                row[i]
                for row in second_hop
                if row[0] in intermediates and row[i] is not None
            ]
            for i in (1, 2)
        )
        return source, len(set(a)), len(set(b)), len(intermediates), len(a), len(b)

    hop_dfs = frame("src int, via int", first_hop), frame(
        "via int, small int, large bigint", second_hop
    )
    result = count_two_hop_endpoints(
        *hop_dfs, {"a": "small", "b": "large"}, with_paths=True
    )
    assert result.columns == ["src", "a", "b", "middles", "a_paths", "b_paths"]
    assert sorted(rows(result)) == sorted(map(build_expected_row, dict(first_hop)))


def test_config_is_restored_after_overlapping_overrides(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    original_value = spark.conf.get(key)
    first_stack = ExitStack()
    second_stack = ExitStack()
    for stack in (first_stack, second_stack):
        stack.enter_context(setting(spark, key, "5"))
    first_stack.close()
    assert spark.conf.get(key) == "5"
    second_stack.close()
    assert spark.conf.get(key) == original_value
