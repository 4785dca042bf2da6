"""Compare the corpus queries that can be expressed in SQL against their reference SQL statements."""

import pytest

from hopweave.llm import queries
from hopweave.llm.statements import load_statement
from tests.comparison import connect, diff_rows


@pytest.mark.parametrize("name", ["document_importance_draw", "embedding_clusters"])
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    result = getattr(queries, name)(spark, data_dir)
    assert (
        diff_rows(
            result.columns,
            result.collect(),
            connect(data_dir).sql(load_statement(name)),
        )
        is None
    )
