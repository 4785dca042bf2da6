import random

import pytest

from hopweave.domains.calls import call_graph, load
from hopweave.domains.calls.queries import call_pagerank
from tests.comparison import connect
from tests.helpers import rows
from tests.test_algorithms import exact_pagerank


def test_call_graph_pagerank_matches_reference(spark, data_dir):
    calls = (
        connect(data_dir)
        .sql("SELECT from_com_id, to_com_id, 1 FROM invocations")
        .fetchall()
    )
    components = list({component for call in calls for component in call[:2]} - {None})
    expected = exact_pagerank(components, [call for call in calls if None not in call])
    assert dict(rows(call_pagerank(spark, data_dir))) == pytest.approx(
        expected, rel=1e-6
    )


def test_pagerank_includes_component_with_only_null_caller(frame):
    calls = frame(
        "from_com_id bigint, to_com_id bigint",
        [(1, 2), (1, 2), (1, 1), (None, 3), (None, None)],
    )
    expected = exact_pagerank([1, 2, 3], [(1, 2, 2), (1, 1, 1)])
    assert dict(rows(call_graph.importance(calls))) == pytest.approx(expected, rel=1e-6)


def test_latency_percentiles_are_within_rank_error_bound(frame):
    rng = random.Random(6)
    latencies_us = {
        1: sorted(rng.sample(range(10**7), 60_000)),
        2: [1500],
        3: [0, 7, 9],
    }
    invalid_calls = [(None, 5), (2, -1), (4, None)]
    calls = [
        (component, latency)
        for component, samples in latencies_us.items()
        for latency in samples
    ] + invalid_calls
    invocations = (
        frame("to_com_id bigint, micros bigint", calls)
        .repartition(9)
        .selectExpr(
            "to_com_id",
            "timestamp_micros(0) AS req_time",
            "timestamp_micros(micros) AS res_time",
        )
    )
    actual = {
        row.component_id: row
        for row in load.compute_latency_percentiles(invocations).collect()
    }
    assert set(actual) == set(latencies_us)
    for component, samples in latencies_us.items():
        assert (actual[component].calls, actual[component].max_ms) == (
            len(samples),
            samples[-1] / 1000,
        )
        for name, quantile in load.PERCENTILES.items():
            rank = samples.index(round(actual[component][name] * 1000)) + 1
            assert abs(rank - quantile * len(samples)) <= len(samples) / 1000 + 1
