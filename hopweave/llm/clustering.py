"""K-means on embeddings, in whole numbers, so that no result depends on row order, partitioning or retries.

The vectors are put on a grid and written out once in packed form. In each of Lloyd's rounds, every task assigns its
vectors by Orchard's search and sends on one row of totals per cluster; no vector is ever shuffled.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_max, array_min, col, lit, size

from hopweave.llm.batches import chunked_udf, struct_array, to_utf8_buffers
from hopweave.llm.columns import seeded_digest, with_struct_fields
from hopweave.llm.orchard import Orchard
from hopweave.plans.staging import staged_briefly

# Approximate number of vector components and visited flags held in memory per search.
_CELLS_PER_SEARCH = 1 << 18
_SUMMARY_SCHEMA = "cluster int, centroid array<bigint>, size bigint, inertia bigint"


class QuantizationGrid(NamedTuple):
    """Quantises vectors of exactly `dimensions` finite components, mapping each component x to floor(`scale` * x)."""

    dimensions: int
    scale: float = 1024

    def holds(self, vector_col: str) -> Column:
        # The NaN check returns null if a component is null, so those vectors are filtered out too.
        has_no_nan = ~array_contains(vector_col, math.nan)
        is_finite = (array_min(vector_col) > -math.inf) & (
            array_max(vector_col) < math.inf
        )
        return (size(vector_col) == self.dimensions) & has_no_nan & is_finite

    def points(self, vectors: pa.Array) -> np.ndarray:
        components = np.floor(
            vectors.flatten().to_numpy().astype(np.float64) * self.scale
        )
        if np.abs(components).max(initial=0) > math.isqrt(2**61 // self.dimensions) - 1:
            raise OverflowError(
                f"at a scale of {self.scale}, squared distances may pass 64 bits; choose a lower one"
            )
        return components.astype(np.int64).reshape(-1, self.dimensions)


class ClusteringResult(NamedTuple):
    """The final `centroids`, and a `summary` of each `cluster`: its `centroid`, `size` and `inertia`.

    Inertia is the sum of squared distances from a centroid to its assigned vectors.
    """

    grid: QuantizationGrid
    centroids: np.ndarray
    summary: DataFrame


def fit_centroids(
    df: DataFrame,
    grid: QuantizationGrid,
    clusters: int,
    rounds: int = 10,
    seed: int = 3,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> ClusteringResult:
    """Fit k-means on the vectors valid for `grid`, skipping null vectors and those with null or non-finite components.

    Centroids are initialised to the vectors whose keys have the smallest `seeded_digest`, with duplicate keys ordered
    by vector. With fewer vectors than `clusters`, there is one centroid per vector, and none for empty input. Each
    iteration moves a centroid to the mean of its vectors, rounded down; empty clusters keep their centroid. Duplicate
    rows are all counted. Fitting stops early on convergence. The neighbour lists take 12 * `clusters`² bytes.
    """
    if clusters < 1 or rounds < 0:
        raise ValueError("clusters must be at least 1, and rounds at least 0")

    def pack(vectors: pa.Array) -> pa.Array:
        data = pa.py_buffer(grid.points(vectors).astype("<i4"))
        return pa.Array.from_buffers(
            pa.binary(4 * grid.dimensions), len(vectors), [None, data]
        ).cast(pa.binary())

    spark = df.sparkSession
    valid_df = df.where(grid.holds(vector_col))
    seed_rows = (
        valid_df.orderBy(seeded_digest(seed, key_col), vector_col)
        .limit(clusters)
        .select(vector_col)
        .collect()
    )
    if not seed_rows:
        return ClusteringResult(
            grid,
            np.zeros((0, grid.dimensions), np.int64),
            spark.createDataFrame([], _SUMMARY_SCHEMA),
        )
    centroids = grid.points(pa.array([row[0] for row in seed_rows]))

    with staged_briefly(
        valid_df.select(
            chunked_udf(pack, "binary", _CELLS_PER_SEARCH)(vector_col).alias("point")
        )
    ) as packed_df:
        sums, sizes, inertias = _compute_cluster_totals(packed_df, centroids)
        for _ in range(rounds):
            new_centroids = np.where(
                sizes > 0, sums // np.maximum(sizes, 1), centroids
            ).astype(np.int64)
            if np.array_equal(new_centroids, centroids):
                break
            centroids = new_centroids
            sums, sizes, inertias = _compute_cluster_totals(packed_df, centroids)
    summary = [
        list(range(len(centroids))),
        centroids.tolist(),
        sizes.ravel().tolist(),
        inertias.ravel().tolist(),
    ]
    table = pa.table(summary, ["cluster", "centroid", "size", "inertia"])
    return ClusteringResult(
        grid, centroids, spark.createDataFrame(table, _SUMMARY_SCHEMA)
    )


def assign_clusters(
    df: DataFrame, clustering: ClusteringResult, vector_col: str = "embedding"
) -> DataFrame:
    """Return the rows with a valid vector, adding the nearest `cluster` and the squared `distance` to its centroid.

    Ties go to the lowest cluster id. Returns no rows if there are no centroids. Requires no shuffle.
    """
    grid, centroids, _ = clustering
    if not len(centroids):
        return df.limit(0).withColumns(
            {"cluster": lit(None).cast("int"), "distance": lit(None).cast("bigint")}
        )
    broadcast_index = df.sparkSession.sparkContext.broadcast(Orchard.of(centroids))

    def orchard_search(vectors: pa.Array) -> pa.Array:
        nearest = broadcast_index.value.nearest(grid.points(vectors))
        return struct_array(
            cluster=nearest.clusters.astype(np.int32), distance=nearest.distances
        )

    chunk_size = _points_per_search(centroids) * grid.dimensions
    search_udf = chunked_udf(orchard_search, "cluster int, distance bigint", chunk_size)
    return with_struct_fields(df.where(grid.holds(vector_col)), search_udf(vector_col))


def _compute_cluster_totals(
    packed_df: DataFrame, centroids: np.ndarray
) -> list[np.ndarray]:
    """Return the vector sums, sizes and inertias as exact integers, with one row per cluster."""
    broadcast_index = packed_df.sparkSession.sparkContext.broadcast(
        Orchard.of(centroids)
    )
    (clusters, dimensions), chunk_size = centroids.shape, _points_per_search(centroids)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((clusters, dimensions + 3), np.int64)
        for batch in batches:
            points = (
                to_utf8_buffers(batch.column(0))[0].view("<i4").reshape(-1, dimensions)
            )
            for start in range(0, len(points), chunk_size):
                chunk = points[start : start + chunk_size]
                nearest = broadcast_index.value.nearest(chunk)
                # Sum the high and low 32 bits of the distances separately to avoid overflow.
                distance_parts = np.divmod(nearest.distances, 2**32)
                np.add.at(
                    totals,
                    nearest.clusters,
                    np.column_stack(
                        [chunk, np.ones(len(chunk), np.int64), *distance_parts]
                    ),
                )
        cells = np.flatnonzero(totals)
        yield pa.record_batch([cells, totals.ravel()[cells]], ["cell", "total"])

    partial_totals = packed_df.mapInArrow(
        aggregate_partition, "cell bigint, total bigint"
    )
    exact_totals = np.zeros((clusters, dimensions + 3), object)
    for cell, total in (
        partial_totals.groupBy("cell")
        .agg(F.sum(col("total").cast("decimal(38,0)")))
        .collect()
    ):
        exact_totals.flat[cell] = int(total)
    broadcast_index.unpersist()
    sums, sizes, inertia_high, inertia_low = np.split(
        exact_totals, [dimensions, dimensions + 1, dimensions + 2], axis=1
    )
    return [sums, sizes, inertia_high * 2**32 + inertia_low]


def _points_per_search(centroids: np.ndarray) -> int:
    return _CELLS_PER_SEARCH // sum(centroids.shape) + 1
