import random

import numpy as np
import pytest

from hopweave.graph import components
from hopweave.graph import pagerank as ranking
from hopweave.graph.pagerank import NotConvergedError, pagerank
from tests.helpers import plan, rows


def exact_pagerank(vertices: list, edges: list[tuple], damping: float = 0.85) -> dict:
    """Compute exact PageRank for (src, dst, weight) edges by solving the linear system."""
    size = len(vertices)
    index = {vertex: position for position, vertex in enumerate(vertices)}
    weights = np.zeros((size, size))
    for src, dst, weight in edges:
        weights[index[dst], index[src]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(size) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            vertices, np.linalg.solve(coefficients, np.full(size, (1 - damping) / size))
        )
    )


def test_connected_components_with_chain_star_and_random_edges(frame, many_tasks):
    rng = random.Random(5)
    chain = rng.sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(150, 190)),
        (300, 300),
        (None, 301),
    ]
    edges += [(rng.randrange(200, 290), rng.randrange(200, 290)) for _ in range(60)]
    expected = {vertex: {vertex} for vertex in range(305)}
    for src, dst in edges:
        if src is not None:
            merged = expected[src] | expected[dst]
            expected.update(dict.fromkeys(merged, merged))
    result_df = components.connected_components(
        frame("id int", [(v,) for v in expected]), frame("src int, dst int", edges)
    )
    assert sorted(rows(result_df)) == [
        (vertex, min(component)) for vertex, component in expected.items()
    ]


def test_connected_components_without_edges(frame):
    assert rows(
        components.connected_components(
            frame("id string", [("a",)]), frame("src string, dst string")
        )
    ) == [("a", "a")]


def test_component_reports(frame):
    member_rows = [
        (1, 1, True),
        (2, 1, False),
        (3, 1, False),
        (4, 4, True),
        (5, 4, True),
        (6, 6, False),
    ]
    members_df = frame("id int, component int, bad boolean", member_rows)
    ranked_df = components.rank_members(
        components.with_component_sizes(members_df.where("id NOT IN (2, 3)"))
    )
    assert rows(ranked_df, "place", "component", "id") == [
        (1, 4, 4),
        (2, 4, 5),
        (3, 1, 1),
        (4, 6, 6),
    ]
    assert rows(
        components.find_partially_flagged_components(members_df, "bad"),
        "id",
        "component_size",
        "flagged",
    ) == [(n, 3, 1) for n in (1, 2, 3)]


GRAPHS = {
    "sinks and loops": [
        (0, 1, 3),
        (0, 1, 1),
        (0, 2, 1),
        (2, 2, 5),
        (3, 4, 1),
        (4, 3, 1),
        (5, 3, 2),
        (5, 6, 1),
    ],
    "hub into a ring": [(leaf, 20, 1) for leaf in range(20)]
    + [(v, 20 + (v + 1) % 20, 1) for v in range(20, 40)],
    "no edges": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_pagerank_matches_exact_solution(frame, name):
    vertices = list(range(40))
    ranks_df = pagerank(
        frame("id int", [(v,) for v in vertices]),
        frame("src int, dst int, weight int", GRAPHS[name]),
    )
    assert dict(rows(ranks_df)) == pytest.approx(
        exact_pagerank(vertices, GRAPHS[name]), rel=1e-6
    )


def test_pagerank_slices_hub_without_shuffling_edges_or_changing_config(
    spark, frame, monkeypatch, many_tasks
):
    monkeypatch.setattr(ranking, "EDGES_PER_SLICE", 3)
    vertices = list(range(20))
    edges = [(0, leaf, leaf) for leaf in range(1, 20)] + [(5, 0, 1)]
    graph = frame("id int", [(v,) for v in vertices]), frame(
        "src int, dst int, weight int", edges
    )
    original_conf = spark.conf.getAll
    pushes = []
    original_checkpoint = ranking.checkpoint

    def record_checkpoint(push_df):
        pushes.append(
            (
                push_df,
                *map(
                    spark.conf.get,
                    ["spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions"],
                ),
            )
        )
        return original_checkpoint(push_df)

    monkeypatch.setattr(ranking, "checkpoint", record_checkpoint)
    assert dict(rows(pagerank(*graph))) == pytest.approx(
        exact_pagerank(vertices, edges), rel=1e-6
    )
    plans = "".join(plan(push_df) for push_df, *_ in pushes[: ranking.PUSHES_PER_BLOCK])
    assert plans.count("Bucketed: true") == ranking.PUSHES_PER_BLOCK
    assert plans.count(") Exchange") == 2 * ranking.PUSHES_PER_BLOCK
    assert {tuple(push_conf) for _, *push_conf in pushes} == {
        ("true", "7")
    } and spark.conf.getAll == original_conf


def test_pagerank_on_empty_graph(frame):
    assert rows(pagerank(frame("id int"), frame("src int, dst int"))) == []


def test_pagerank_raises_on_null_weight_or_non_convergence(frame):
    vertices = frame("id int", [(v,) for v in range(40)])
    with pytest.raises(Exception, match="must be positive"):
        pagerank(vertices, frame("src int, dst int, weight int", [(0, 1, None)]))
    with pytest.raises(NotConvergedError):
        pagerank(
            vertices,
            frame("src int, dst int", [(v, v + 1) for v in range(39)]),
            max_iterations=1,
        )
