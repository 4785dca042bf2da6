import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from hopweave.llm.clustering import QuantizationGrid, assign_clusters, fit_centroids
from hopweave.llm.orchard import Orchard
from hopweave.llm.queries import embedding_clusters
from hopweave.sources.files import read_table
from tests.helpers import sorted_null_safe, plan, rows
from tests.llm.texts import extra_columns_preserved, with_extra_columns
from tests.test_recovery import simulate_executor_loss

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force(
    embeddings: list[tuple], dimensions: int, clusters: int, rounds: int = 10
) -> list[tuple]:
    points = [
        (key, [math.floor(1024 * x) for x in vector])
        for key, vector in embeddings
        if vector
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    centroids = [
        point
        for _, point in sorted(
            (sha256(f"3:{'' if k is None else k}"), p) for k, p in points
        )[:clusters]
    ]

    def assign_points() -> list[tuple[int, int]]:
        return [
            min(
                (sum((a - b) ** 2 for a, b in zip(point, centroid)), n)
                for n, centroid in enumerate(centroids)
            )
            for _, point in points
        ]

    for _ in range(rounds):
        assignments = assign_points()
        for cluster in range(len(centroids)):
            if members := [
                point for (_, point), (_, n) in zip(points, assignments) if n == cluster
            ]:
                centroids[cluster] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
    assignments = assign_points()
    inertias = [
        sum(distance for distance, n in assignments if n == cluster)
        for cluster in range(len(centroids))
    ]
    return sorted_null_safe(
        (
            key,
            n,
            distance,
            inertias[n],
            sum(inertias),
            sha256(",".join(map(str, centroids[n]))),
        )
        for (key, _), (distance, n) in zip(points, assignments)
    )


def small_points(max_points: int):
    """Few different values, so that ties and coinciding centroids are common."""
    return arrays(
        np.int64,
        st.tuples(st.integers(1, max_points), st.just(2)),
        elements=st.integers(-4, 4),
    )


@settings(deadline=None, max_examples=300, database=None)
@given(small_points(12), small_points(40))
def test_nearest_centroid_search_matches_brute_force(centroids, points):
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    nearest = Orchard.of(centroids).nearest(points)
    assert nearest.clusters.tolist() == distances.argmin(axis=1).tolist()
    assert nearest.distances.tolist() == distances.min(axis=1).tolist()


@pytest.mark.parametrize("centroids", [[[0], [6]], [[6], [0]]])
def test_centroid_at_exactly_twice_the_distance_is_not_pruned(centroids):
    assert Orchard.of(np.array(centroids)).nearest(
        np.array([[3]])
    ).clusters.tolist() == [0]


def test_search_prunes_most_centroids_on_clustered_data():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1_000, 1_000, (300, 4))
    points = centroids[rng.integers(300, size=2_000)] + rng.integers(
        -40, 40, (2_000, 4)
    )
    assert Orchard.of(centroids).nearest(points).comparisons < 0.15 * len(points) * len(
        centroids
    )


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result = embedding_clusters(spark, data_dir)
    assert rows(result) == brute_force(
        rows(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"), 64, 8
    )
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]


@pytest.mark.parametrize(("clusters", "rounds"), [(1, 1), (3, 0), (3, 10), (20, 2)])
def test_handles_edge_case_rows_and_column_name_collisions(
    spark, frame, clusters, rounds
):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 0.0],
    ]
    valid = [
        (1, [0.5, -0.25]),
        (1, [0.5, -0.25]),
        (2, [3.0, 1.0]),
        (2, [-3.0, 1.0]),
        (None, [-1e-4, 1e5]),
        (3, [0, 0]),
    ]
    df = with_extra_columns(
        frame(EMBEDDINGS_SCHEMA, [*enumerate(invalid, 10), *valid]), "CLUSTER", "point"
    ).repartition(3)
    result = assign_clusters(
        df, fit_centroids(df, QuantizationGrid(2), clusters, rounds)
    )
    simulate_executor_loss(spark)
    expected = brute_force(rows(df, "vec_id", "embedding"), 2, clusters, rounds)
    assert rows(result, "vec_id", "cluster", "distance") == sorted_null_safe(
        row[:3] for row in expected
    )
    assert len(expected) == len(valid) and extra_columns_preserved(result, "point")


def test_identical_vectors_are_all_assigned_to_first_cluster(spark):
    duplicates = spark.range(20_000).selectExpr(
        "id AS vec_id", "array(1F, -1F) AS embedding"
    )
    clustering = fit_centroids(duplicates, QuantizationGrid(2), clusters=3)
    assert rows(clustering.summary) == [
        (n, [1024, -1024], 0 if n else 20_000, 0) for n in range(3)
    ]
    assert "Exchange" not in plan(assign_clusters(duplicates, clustering))


def test_empty_input_returns_no_clusters(spark, frame, tmp_path):
    frame(EMBEDDINGS_SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert embedding_clusters(spark, str(tmp_path)).collect() == []


def test_raises_when_distances_would_overflow(frame):
    with pytest.raises(OverflowError, match="scale"):
        fit_centroids(
            frame(EMBEDDINGS_SCHEMA, [(1, [1e30, 0.0])]),
            QuantizationGrid(2),
            clusters=1,
        )
