"""Compare query output with expected results computed by hand, independently of the reference SQL."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopweave.cli import discover_queries
from tests import worked
from tests.helpers import sorted_null_safe, selected_names

MODULES = [
    importlib.import_module(module_info.name)
    for module_info in pkgutil.iter_modules(worked.__path__, "tests.worked.")
]
EXAMPLES = {name: module for module in MODULES for name in module.EXPECTED}
# Generated string IDs can be any unique value, so they are excluded from the comparison.
GENERATED_ID_COLUMNS = {
    ("edge_id", "string"),
    ("fact_id", "string"),
    ("resource_id", "string"),
}
# In these queries the ID columns above come from the input, so they are still compared.
QUERIES_WITH_INPUT_IDS = {"endpoint_attack_chains"}


def expected(name: str) -> worked.Part:
    expectation = EXAMPLES[name].EXPECTED[name]
    return (
        expectation
        if isinstance(expectation, worked.Part)
        else worked.Part("true", expectation)
    )


def plain(value):
    if isinstance(value, tuple):
        return tuple(map(plain, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, since a single small query leaves most cores idle."""
    queries = discover_queries()
    data_dirs = {module: tmp_path_factory.mktemp("worked") for module in MODULES}
    for module, data_dir in data_dirs.items():
        for table, (schema_ddl, rows) in module.TABLES.items():
            schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
            records = [dict(zip(schema.names, row, strict=False)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, schema), data_dir / f"{table}.parquet"
            )

    def run_query(name: str) -> list:
        result_df = queries[name](spark, str(data_dirs[EXAMPLES[name]]))
        ignored_columns = [
            column
            for column, _ in GENERATED_ID_COLUMNS.intersection(result_df.dtypes)
            if name not in QUERIES_WITH_INPUT_IDS
        ]
        return (
            result_df.where(expected(name).condition).drop(*ignored_columns).collect()
        )

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in selected_names(request)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(results, name):
    assert sorted_null_safe(map(plain, results[name].result())) == sorted_null_safe(
        expected(name).rows
    )
