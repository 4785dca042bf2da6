"""A breadth-first search level (frontier): the partial paths that reach their `end` in the same number of hops."""

from collections.abc import Iterable
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hopweave.graph.adjacency import Adjacency
from hopweave.operators.joins import JoinSide
from hopweave.plans.staging import materialise_with_metric, row_identity, stage


class Level(NamedTuple):
    """A search level materialised to shared storage, and its row count."""

    frame: DataFrame
    rows: int

    @classmethod
    def of(cls, df: DataFrame) -> "Level":
        """Stage a level as Parquet. A checkpoint would propagate join estimates and constraints to the next level."""
        return cls(*materialise_with_metric(stage, df, F.count("*")))

    def extend(self, edges: Adjacency) -> DataFrame:
        """Join each path to the outgoing edges of its `end` vertex, and set `end` to the edge's destination."""
        frontier = JoinSide(
            self.frame.withColumn("_path", row_identity()), [col("end")], ["_path"]
        )
        return (
            edges.follow(frontier, self.rows)
            .drop("_path", "end", "src")
            .withColumnRenamed("dst", "end")
        )


def hop_range(max_hops: int | None) -> Iterable[int]:
    """Return hop numbers from 1 to `max_hops` inclusive, unbounded if `max_hops` is None."""
    return count(1) if max_hops is None else range(1, max_hops + 1)
