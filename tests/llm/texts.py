"""Synthetic text and table generators for the tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to".split(),
    "bb": "sch erb und wig öt zäh fru quo".split(),
}


def generate_text(num_words: int, seed: int = 0, language: str = "aa") -> str:
    """Generate seeded random sentences in a synthetic language."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        word + "." * (pos % 9 == 8 or pos == num_words - 1)
        for pos, word in enumerate(words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty, blank and very long texts, and duplicate keys and rows."""
    rows = [
        (1, generate_text(80, 1), "aa", "web"),
        (2, generate_text(80, 2, "bb"), "bb", "books"),
        (3, None, "aa", "web"),
        (4, "", "aa", "web"),
        (5, " \t\r\n", None, "web"),
        (6, generate_text(30_000, 6), "aa", None),
        (7, generate_text(70, 7), None, "web"),
        (7, generate_text(70, 7), None, "web"),
        (8, generate_text(60, 8), "aa", "books"),
        (8, generate_text(60, 9, "bb"), "bb", "books"),
        (None, generate_text(60, 10) + " 𝒳😀\x00", "aa", "web"),
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns plus some with edge-case names, each containing its own name as a literal."""
    return df.withColumns(
        {name: lit(name) for name in ("a.b", "_record", "count", *column_names)}
    )


def extra_columns_preserved(df: DataFrame, *column_names: str) -> bool:
    return all(
        row[name] == name
        for row in df.collect()
        for name in ("a.b", "_record", "count", *column_names)
    )
