import pytest

from hopweave.sources.files import read_table
from tests.llm.texts import DOCUMENTS_SCHEMA, edge_case_rows


@pytest.fixture(scope="session")
def documents(spark, data_root):
    return read_table(spark, str(data_root / "sf0.01"), "documents")


@pytest.fixture(scope="session")
def texts(frame):
    """Return a factory that builds a documents DataFrame from texts, with sequential IDs starting at 0."""
    return lambda *doc_texts: frame("doc_id bigint, text string", enumerate(doc_texts))


@pytest.fixture(scope="session")
def odd_documents(frame):
    return frame(DOCUMENTS_SCHEMA, edge_case_rows())


@pytest.fixture(scope="session")
def no_documents(frame):
    return frame(DOCUMENTS_SCHEMA)
