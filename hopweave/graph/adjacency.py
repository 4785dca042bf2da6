"""Edges bucketed once, so that multi-hop traversals can join to them without reshuffling them."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, lit

from hopweave.operators.joins import TILE_ROWS, JoinSide, skew_join, tiled_join_on
from hopweave.plans.staging import (
    materialise_with_metric,
    row_identity,
    stage,
    stage_bucketed,
    unique_name,
)
from hopweave.session import shuffle_partitions
from hopweave.sinks.catalog import (
    register_bucketed_table,
    drop_tables,
    publish_bucketed,
    table_location,
)

# A vertex with more edges than this is a hub. Its edges are salted into slices to spread them across buckets.
EDGES_PER_SLICE = 10_000
# A vertex with more frontier rows than this is treated as a hot key.
CROWD_ROWS = TILE_ROWS

_EDGES_PER_BUCKET = 25_000


class Hubs(NamedTuple):
    """The slice count (`_slices`) of each `_hub`, and the hub edges bucketed by `src` and `_slice`."""

    sizes: DataFrame
    edges: DataFrame


class Degrees(NamedTuple):
    """Degree statistics for one direction: hub `sizes` (None if no hubs), sum (`total`) and maximum (`widest`)."""

    sizes: DataFrame | None
    total: int
    widest: int

    @classmethod
    def of(cls, edges: DataFrame) -> "Degrees":
        """Compute out-degree statistics, ignoring edges with a null endpoint."""
        return cls._of_counts(
            edges.dropna(subset=["src", "dst"]).groupBy(expr("src AS _hub")).count()
        )[0]

    @classmethod
    def both_ways(cls, edges: DataFrame) -> list["Degrees"]:
        """Compute out-degree and in-degree statistics in one pass. A hub in either direction is a hub in both."""
        endpoints = edges.dropna(subset=["src", "dst"]).selectExpr(
            "posexplode(array(src, dst)) AS (side, _hub)"
        )
        counts = expr("count_if(side = 0) AS outward"), expr(
            "count_if(side = 1) AS inward"
        )
        return cls._of_counts(endpoints.groupBy("_hub").agg(*counts))

    @classmethod
    def _of_counts(cls, counts: DataFrame) -> list["Degrees"]:
        """Build statistics from `counts`, which has each vertex as `_hub`, then one degree column per direction."""
        degree_cols = counts.columns[1:]
        is_hub = " OR ".join(f"{c} > {EDGES_PER_SLICE}" for c in degree_cols)
        metrics = [
            expr(
                f"array(count_if(({is_hub}) AND {c} > 0), nvl(sum({c}), 0), nvl(max({c}), 0))"
            )
            for c in degree_cols
        ]
        hubs, stats = materialise_with_metric(
            lambda rows: stage(rows.where(is_hub)), counts, array(*metrics)
        )

        def count_slices(col: str) -> DataFrame:
            return hubs.where(f"{col} > 0").selectExpr(
                "_hub", f"int(ceil({col} / {EDGES_PER_SLICE})) AS _slices"
            )

        return [
            cls(count_slices(c) if hub_count else None, total, max_degree)
            for c, (hub_count, total, max_degree) in zip(
                degree_cols, stats, strict=True
            )
        ]


class Adjacency(NamedTuple):
    """Non-hub edges bucketed by `src` (`ordinary`), optional `hubs`, and the maximum degree (`widest`).

    Each hop shuffles its frontier rows to the edge buckets, and buckets that receive no rows aren't read. Only the
    edges of hot keys are replicated, into tiles, and each of those yields over `CROWD_ROWS` output rows. This limits
    each task to roughly that many output rows per edge it holds, regardless of skew in the edges or the frontier.
    """

    ordinary: DataFrame
    hubs: Hubs | None
    widest: int

    @classmethod
    def of(
        cls, edges: DataFrame, table: str | None = None, buckets: int | None = None
    ) -> "Adjacency":
        """Bucket edges with non-null endpoints, in scratch storage or in the catalog as `table` and `<table>_hubs`."""
        return cls.of_staged(stage(edges.dropna(subset=["src", "dst"])), table, buckets)

    @classmethod
    def of_staged(
        cls,
        edges: DataFrame,
        table: str | None = None,
        buckets: int | None = None,
        degrees: Degrees | None = None,
    ) -> "Adjacency":
        """Like `of`, but for edges that are already staged. Computes `degrees` if not provided."""
        staged = edges.dropna(subset=["src", "dst"])
        hub_sizes, edge_count, max_degree = degrees or Degrees.of(edges)
        buckets = buckets or min(
            edge_count // _EDGES_PER_BUCKET + 1, shuffle_partitions(edges.sparkSession)
        )

        if hub_sizes is None:
            key = ["src"]
            rows = (
                publish_bucketed(staged, table, key, buckets)
                if table
                else stage_bucketed(staged, key, buckets)
            )
            return cls(_identified(rows), None, max_degree)
        if table:
            unsalted, salted = _publish_split_by_hub(
                _salt_hub_edges(staged, hub_sizes, "left"), table, buckets
            )
        else:
            unsalted = stage_bucketed(
                skew_join(staged, hub_sizes, expr("src = _hub"), "left_anti"),
                ["src"],
                buckets,
            )
            salted = stage_bucketed(
                _salt_hub_edges(staged, hub_sizes, "inner"), ["src", "_slice"], buckets
            )
        return cls(
            _identified(unsalted), Hubs(hub_sizes, _identified(salted)), max_degree
        )

    def edges(self) -> DataFrame:
        """Return all edges with their original columns."""
        return self._all_edges().drop("_edge")

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Adjacency":
        """Filter, project or alias the edges without rebucketing. `func` must preserve `src` and internal columns."""
        hubs = self.hubs and self.hubs._replace(edges=func(self.hubs.edges))
        return Adjacency(func(self.ordinary), hubs, self.widest)

    def follow(self, frontier: JoinSide, max_rows: int | None = None) -> DataFrame:
        """Join each frontier row to the outgoing edges of the vertex given by its single join key.

        Eagerly scans the rows for hot keys, unless `max_rows`, an upper bound on their count, makes that unnecessary.
        """
        rows, (at,) = frontier.rows, frontier.keys
        if (
            max_rows is not None
            and max_rows * min(self.widest, CROWD_ROWS) <= CROWD_ROWS**2
        ):
            return self.follow_uncrowded(rows, at)
        hot_keys = (
            rows.groupBy(at.alias("_crowded"))
            .count()
            .where(f"count > {CROWD_ROWS}")
            .select("_crowded")
        )
        hot_keys, hot_key_count = materialise_with_metric(stage, hot_keys, count("*"))
        if not hot_key_count:
            return self.follow_uncrowded(rows, at)
        is_hot_key = at.eqNullSafe(F.col("_crowded"))
        edges = skew_join(
            self._all_edges(), hot_keys, expr("src = _crowded"), "left_semi"
        )
        tiled = tiled_join_on(
            frontier._replace(
                rows=skew_join(rows, hot_keys, is_hot_key, "left_semi"),
                tile_rows=CROWD_ROWS,
            ),
            JoinSide(_with_join_key(edges), [F.col("_src")], ["_edge"], CROWD_ROWS),
            lit(True),
        )
        non_skewed = self.follow_uncrowded(
            skew_join(rows, hot_keys, is_hot_key, "left_anti"), at
        )
        return non_skewed.union(tiled.drop("_src", "_edge"))

    def follow_uncrowded(self, rows: DataFrame, at: Column) -> DataFrame:
        """Like `follow`, but assumes few rows per value of the join key `at`. Lazy, and never shuffles the edges."""
        condition = at == F.col("_src")
        # Force a sort-merge join: broadcasting a small edge table would concentrate the output in the few scan tasks.
        joins = [rows.join(_with_join_key(self.ordinary).hint("merge"), condition)]
        if self.hubs:
            hub_rows = skew_join(rows, self.hubs.sizes, at == F.col("_hub"))
            per_slice = hub_rows.withColumn(
                "_wanted", expr("explode(sequence(0, _slices - 1))")
            )
            joins.append(
                per_slice.join(
                    _with_join_key(self.hubs.edges).hint("merge"),
                    condition & expr("_wanted = _slice"),
                )
            )
        internal_cols = "_src", "_edge", "_hub", "_slices", "_wanted", "_slice"
        return reduce(
            DataFrame.union, [joined.drop(*internal_cols) for joined in joins]
        )

    def _all_edges(self) -> DataFrame:
        return (
            self.ordinary.union(self.hubs.edges.drop("_slice"))
            if self.hubs
            else self.ordinary
        )


def _identified(edges: DataFrame) -> DataFrame:
    return edges.withColumn("_edge", row_identity())


def _salt_hub_edges(edges: DataFrame, hub_sizes: DataFrame, how: str) -> DataFrame:
    """Return hub edges with a `_slice` salt column. If `how` is 'left', also keep non-hub edges, with a null salt."""
    joined = skew_join(_identified(edges), hub_sizes, expr("src = _hub"), how)
    return joined.withColumn("_slice", expr("int(pmod(_edge, _slices))")).drop(
        "_edge", *hub_sizes.columns
    )


def _publish_split_by_hub(
    edges: DataFrame, table: str, buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Publish edges with a null `_slice` as `table` and the rest as `<table>_hubs`, in one partitioned write."""
    spark = edges.sparkSession
    temp_table = unique_name(table)
    key = ["src", "_slice"]
    publish_bucketed(
        edges.withColumn("_sliced", expr("_slice IS NOT NULL")),
        temp_table,
        key,
        buckets,
        "_sliced",
    )
    path = table_location(spark, temp_table)
    drop_tables(spark, [temp_table])
    # Nulls don't affect Spark's bucket hash, so unsalted edges are effectively bucketed by `src` alone.
    unsalted = register_bucketed_table(
        spark,
        table,
        edges.drop("_slice").schema,
        f"{path}/_sliced=false",
        ["src"],
        buckets,
    )
    return unsalted, register_bucketed_table(
        spark, f"{table}_hubs", edges.schema, f"{path}/_sliced=true", key, buckets
    )


def _with_join_key(edges: DataFrame) -> DataFrame:
    """Copy `src` to the join key `_src`, since the other side of the join may have its own `src` column."""
    return edges.withColumn("_src", F.col("src"))
