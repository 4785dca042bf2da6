"""Save and load fitted models as small Parquet tables, so later batches are scored exactly like the first.

Models are only written to a new directory. Each has one row per bucket or cluster, regardless of corpus size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from hopweave.llm.clustering import ClusteringResult, QuantizationGrid
from hopweave.llm.importance import HashedNgramFeatures, ImportanceModel


def save_importance(spark: SparkSession, model: ImportanceModel, path: str) -> None:
    """Write each `bucket` with its `gain` and the maximum n-gram length (`longest`)."""
    gains = spark.createDataFrame(
        pa.table({"bucket": np.arange(len(model.gains)), "gain": model.gains})
    )
    gains.withColumn("longest", lit(model.features.longest)).coalesce(1).write.parquet(
        path
    )


def load_importance(spark: SparkSession, path: str) -> ImportanceModel:
    """Load a model written by `save_importance`."""
    table = spark.read.parquet(path).toArrow().sort_by("bucket")
    return ImportanceModel(
        HashedNgramFeatures(table["longest"][0].as_py(), len(table)),
        table["gain"].to_pylist(),
    )


def save_clustering(clustering: ClusteringResult, path: str) -> None:
    """Write the cluster summary. The grid is stored as schema metadata, so it is preserved even with no clusters."""
    clustering.summary.withMetadata("centroid", clustering.grid._asdict()).coalesce(
        1
    ).write.parquet(path)


def load_clustering(spark: SparkSession, path: str) -> ClusteringResult:
    """Load a clustering written by `save_clustering`."""
    summary = spark.read.parquet(path)
    grid = QuantizationGrid(**summary.schema["centroid"].metadata)
    centroids = summary.toArrow().sort_by("cluster")["centroid"].to_pylist()
    return ClusteringResult(
        grid, np.array(centroids, np.int64).reshape(-1, grid.dimensions), summary
    )
