"""Match each query to its best candidate by weighted term overlap, without materialising all query-candidate pairs."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, size
from pyspark.sql.types import StructType

from hopweave.operators.dedup import first_per_key
from hopweave.operators.joins import skew_join
from hopweave.plans.shipping import ship_package
from hopweave.plans.staging import stage

# Approximate total number of query terms and candidate terms compared in one tile.
QUERY_TERMS_PER_TILE = 200_000
CANDIDATE_TERMS_PER_TILE = 1_000_000


def best_overlaps(
    queries: DataFrame, candidates: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the `candidate` with the highest `overlap` per `on` group and `query`. Ties go to the smallest candidate.

    `queries` has one row per group and `query`, with distinct `terms` and their positive integer `weights`. A
    candidate's `terms` are combined across all of its rows in the group, and its overlap is the total weight of the
    query terms it contains. Queries that share no terms with any candidate are omitted.

    Every candidate is scored, in tiles that each emit at most one row per query. Both inputs are read twice.
    """
    ship_package(queries.sparkSession)

    def count_splits(df: DataFrame, terms_per_tile: int, output_col: str) -> DataFrame:
        return df.groupBy(*on).agg(
            (floor(F.sum(size("terms")) / terms_per_tile) + 1).alias(output_col)
        )

    grids = count_splits(queries, QUERY_TERMS_PER_TILE, "_rows")
    grids = stage(
        grids.join(
            count_splits(candidates, CANDIDATE_TERMS_PER_TILE, "_columns"), list(on)
        )
    )

    def group_by_tile(df: DataFrame, key: str, salt_axis: str, replica_axis: str):
        salted = skew_join(df, grids, list(on)).selectExpr(
            *df.columns,
            f"pmod(xxhash64({key}), {salt_axis}s) AS {salt_axis}",
            f"explode(sequence(0L, {replica_axis}s - 1)) AS {replica_axis}",
        )
        return salted.toDF(*salted.columns).groupBy(*on, "_row", "_column")

    def find_best_in_tile(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        ids = pc.unique(candidate_tile["candidate"]).sort()
        best_idx, overlaps = _find_best_candidates(query_tile, candidate_tile, ids)
        matched = np.flatnonzero(overlaps)
        best = (
            query_tile.select([*on, "query"])
            .take(matched)
            .append_column("candidate", ids.take(best_idx[matched]))
        )
        return best.append_column("overlap", pa.array(overlaps[matched]))

    schema = StructType(
        [*queries.select(*on, "query").schema, candidates.schema["candidate"]]
    ).add("overlap", "long")
    cogrouped = group_by_tile(queries, "query", "_row", "_column").cogroup(
        group_by_tile(candidates, "candidate", "_column", "_row")
    )
    best_per_tile = cogrouped.applyInArrow(find_best_in_tile, schema.toNullable())
    return first_per_key(best_per_tile, [*on, "query"], [-col("overlap"), "candidate"])


def _find_best_candidates(
    queries: pa.Table, candidates: pa.Table, ids: pa.Array
) -> np.ndarray:
    """For each query, return the index in `ids` of the first candidate with the highest overlap, and that overlap."""
    best = np.zeros((2, len(queries)), np.int64)
    if not len(queries) or not len(ids):
        return best
    query_terms = pc.list_flatten(queries["terms"])
    vocabulary = pc.unique(query_terms)
    term_idx = (
        pc.index_in(pc.list_flatten(candidates["terms"]), vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    candidate_idx = np.repeat(
        pc.index_in(candidates["candidate"], ids),
        pc.list_value_length(candidates["terms"]),
    )
    term_idx, postings = np.divmod(
        np.sort((term_idx * len(ids) + candidate_idx)[term_idx >= 0]), len(ids)
    )
    inverted_index = np.split(
        postings, np.searchsorted(term_idx, np.arange(1, len(vocabulary)))
    )

    terms = pc.index_in(query_terms, vocabulary).to_pylist()
    weights = pc.list_flatten(queries["weights"]).to_pylist()
    for query_idx, (start, end) in enumerate(
        pairwise([0, *np.cumsum(pc.list_value_length(queries["terms"]))])
    ):
        overlaps = np.zeros(len(ids), np.int64)
        for term, weight in zip(terms[start:end], weights[start:end], strict=True):
            # NumPy advanced indexing adds the weight only once, even if a candidate is repeated in the posting list.
            overlaps[inverted_index[term]] += weight
        best[:, query_idx] = overlaps.argmax(), overlaps.max()
    return best
