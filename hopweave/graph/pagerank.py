"""Weighted PageRank.

Up to a scale factor, the scores solve x = 1 + A x, where A is the damped transition matrix. The score of dangling
vertices is redistributed uniformly, which only changes that factor. The job therefore pushes a residual through A,
accumulates the contributions, and normalises once at the end. The edges are bucketed once and never reshuffled:
a push shuffles only per-vertex values.

Pushes run in blocks. After each block, its iterates are combined to minimise the residual norm, which roughly
halves the number of joins (reduced rank extrapolation; Sidi, "Vector extrapolation methods with applications to
solution of large systems of equations and to PageRank computations", 2008).
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from hopweave.operators.dedup import union_all
from hopweave.operators.joins import skew_join
from hopweave.operators.ranking import scalar_aggregate
from hopweave.plans.staging import (
    checkpoint,
    materialise_with_metric,
    stage,
    stage_bucketed,
)
from hopweave.session import moved, shuffle_partitions, create_isolated_session

PUSHES_PER_BLOCK = 8

# Split each vertex's outgoing edges into slices of about this size, spreading hubs across buckets to limit skew.
EDGES_PER_SLICE = 10_000
_EDGES_PER_BUCKET = 100_000


class NotConvergedError(RuntimeError):
    """The scores didn't reach the tolerance within the allowed number of iterations."""


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_iterations: int = 1000,
) -> DataFrame:
    """Return `id` and `score` per vertex. Scores sum to 1, each within the relative `tolerance` of its true value.

    `edges` has `src`, `dst` and optionally a positive `weight`; weights of parallel edges are summed. Every endpoint
    must be an `id` in `vertices`.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")
    transitions = _bucket_transitions(_build_transitions(vertices, edges, damping))
    state = transitions.where("share IS NULL").selectExpr(
        "src AS id", "slices", "0D AS score", "1D AS residual0"
    )
    residual_cols = [f"residual{step}" for step in range(PUSHES_PER_BLOCK + 1)]
    merge_aggs = [
        expr(f"max({name}) AS {name}") for name in ("slices", "score", *residual_cols)
    ]
    products_sql = ", ".join(
        f"sum({a} * {b})"
        for i, a in enumerate(residual_cols)
        for b in residual_cols[i:]
    )
    inner_products = expr(f"array({products_sql})")

    for _ in range(0, max_iterations, PUSHES_PER_BLOCK):
        current = state.selectExpr("id", "slices", "residual0 AS residual")
        steps = [state]
        for name in residual_cols[1:]:
            current = checkpoint(_push(current, transitions))
            steps.append(current.withColumnRenamed("residual", name))
        block, products = materialise_with_metric(
            checkpoint, union_all(steps).groupBy("id").agg(*merge_aggs), inner_products
        )
        state = _mix_iterates(block, residual_cols, _mixing_weights(products, damping))
        # If every residual is at most r, the relative error of each score, and so of their total, is at most r.
        if state.where(f"abs(residual0) > {tolerance / 2}").isEmpty():
            scores = moved(state, vertices.sparkSession)
            return scores.select(
                "id",
                (col("score") / scalar_aggregate(scores, "sum(score)")).alias("score"),
            )
    raise NotConvergedError(
        f"PageRank didn't reach a tolerance of {tolerance} in {max_iterations} iterations"
    )


def _build_transitions(
    vertices: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's damped transition probability (`share`) and assign it to a `slice` of its source.

    Each vertex also gets a self-loop row, with slice -1 and a null share, that stores its number of `slices`. This
    row preserves vertices that receive no contributions, so a push needs only one join and one aggregation.
    """
    validated_weight_sql = "if(weight > 0 AND weight < 'inf'::double, weight, raise_error('edge weights must be positive numbers'))"
    weight = expr(validated_weight_sql if "weight" in edges.columns else "1").cast(
        "double"
    )
    weights = edges.groupBy("src", "dst").agg(F.sum(weight).alias("weight"))
    totals = weights.groupBy("src").agg(
        F.sum("weight").alias("total"),
        expr(f"int(ceil(count(*) / {EDGES_PER_SLICE})) AS slices"),
    )
    shares = skew_join(weights, totals, "src").selectExpr(
        "src",
        "int(pmod(xxhash64(dst), slices)) AS slice",
        "dst",
        f"{damping}D * weight / total AS share",
    )
    vertex_totals = vertices.selectExpr("id AS src").join(totals, "src", "left")
    return union_all(
        [
            shares,
            vertex_totals.selectExpr(
                "src", "-1 AS slice", "src AS dst", "nvl(slices, 0) AS slices"
            ),
        ]
    )


def _bucket_transitions(transitions: DataFrame) -> DataFrame:
    """Bucket the transitions and bind them to an isolated session that runs a push as one job with a task per bucket.

    Adaptive query execution is disabled because it would replan after each shuffle for no benefit: bucketing
    determines the joins, hubs are already sliced, and contributions are partially aggregated before the shuffle.
    """
    spark = transitions.sparkSession
    staged, row_count = materialise_with_metric(stage, transitions, count("*"))
    num_buckets = min(row_count // _EDGES_PER_BUCKET + 1, shuffle_partitions(spark))
    session_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_buckets),
    }
    return moved(
        stage_bucketed(staged, ["src", "slice"], num_buckets),
        create_isolated_session(spark, session_conf),
    )


def _push(residuals: DataFrame, transitions: DataFrame) -> DataFrame:
    messages = residuals.selectExpr(
        "id AS src", "explode(sequence(-1, slices - 1)) AS slice", "residual"
    )
    incoming = transitions.join(
        messages.hint("shuffle_hash"), ["src", "slice"]
    ).groupBy(expr("dst AS id"))
    return incoming.agg(
        expr("max(slices) AS slices"),
        expr("coalesce(sum(residual * share), 0) AS residual"),
    )


def _mixing_weights(products: list[float | None], damping: float) -> np.ndarray:
    """Use the residuals' inner products to find weights that sum to 1 and minimise the combined residual norm."""
    size = PUSHES_PER_BLOCK + 1
    last_iterate_weights = np.eye(size)[-1]
    gram = np.zeros((size, size))
    gram[np.triu_indices(size)] = [product or 0.0 for product in products]
    gram += np.triu(gram, 1).T
    norms = np.sqrt(np.diag(gram))
    if not norms.all():
        return last_iterate_weights
    # The residuals are nearly parallel, so the system is scaled and slightly regularised.
    weights = (
        np.linalg.solve(gram / np.outer(norms, norms) + 1e-13 * np.eye(size), 1 / norms)
        / norms
    )
    weights /= weights.sum()
    improves_convergence = weights @ gram @ weights <= gram[0, 0] * damping ** (
        2 * PUSHES_PER_BLOCK
    )
    return weights if improves_convergence else last_iterate_weights


def _mix_iterates(
    block: DataFrame, residual_cols: list[str], weights: np.ndarray
) -> DataFrame:
    """Return the weighted mean of the block's iterates, where iterate k is the score plus residuals 0 to k - 1."""
    score_delta_sql = " + ".join(
        f"{float(weights[k + 1 :].sum())!r}D * {name}"
        for k, name in enumerate(residual_cols)
    )
    residual_sql = " + ".join(
        f"{float(weight)!r}D * {name}" for weight, name in zip(weights, residual_cols)
    )
    return block.selectExpr(
        "id",
        "slices",
        f"score + {score_delta_sql} AS score",
        f"{residual_sql} AS residual0",
    )
