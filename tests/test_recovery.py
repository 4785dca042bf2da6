"""Test that results survive executor loss, without depending on the lost shuffle output or cached blocks."""

import pytest

from hopweave.graph.components import connected_components
from hopweave.graph.paths import reach
from hopweave.operators.ordered import number_rows
from tests.helpers import rows

JOBS = {
    "numbering": lambda ids, edges: number_rows(
        edges.distinct(), "n", ["dst"], by=["src"]
    ),
    "reach": lambda ids, edges: reach(ids, edges, 2),
    "components": connected_components,
}


def simulate_executor_loss(spark) -> None:
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize("job", JOBS)
def test_results_survive_executor_loss(spark, many_tasks, job):
    ids = spark.range(200)
    result = JOBS[job](ids, ids.selectExpr("id div 20 AS src", "id AS dst"))
    before = rows(result)
    simulate_executor_loss(spark)
    assert rows(result) == rows(result, "*") == before
