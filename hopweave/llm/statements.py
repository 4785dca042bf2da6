"""What some of the corpus queries return, stated a second time in DuckDB SQL. The tests compare the two."""

from pathlib import Path


def load_statement(name: str) -> str:
    """The statement of the function `name` of `queries`, ready to run over views of the input tables."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text()
