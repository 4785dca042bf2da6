"""Compare each query with its reference SQL statement. Use --tables to select the input data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hopweave.cli import discover_queries
from hopweave.domains import statements
from tests.comparison import connect, diff_rows
from tests.helpers import plan, selected_names

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(set(QUERIES) & set(statements.names()))


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Run the selected queries concurrently, since a single small query leaves most cores idle."""

    def run_query(name: str):
        result_df = QUERIES[name](spark, data_dir)
        return result_df, result_df.collect()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in selected_names(request)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outcomes, data_dir, name):
    result_df, actual_rows = outcomes[name].result()
    assert (
        diff_rows(
            result_df.columns,
            actual_rows,
            connect(data_dir).sql(statements.load_statement(name)),
        )
        is None
    )
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan(result_df)


def test_only_approximate_queries_lack_reference_sql():
    assert set(QUERIES) - set(QUERIES_WITH_SQL) == {
        "article_entity_extraction",
        "call_latency_percentiles",
        "call_pagerank",
    }
