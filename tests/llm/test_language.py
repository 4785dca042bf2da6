import math
import re

import pytest

from hopweave.llm.language import (
    build_profile,
    fit_languages,
    identify_language,
    filter_by_language_score,
)
from hopweave.llm.queries import document_languages
from tests.helpers import plan, rows, values
from tests.llm.texts import extra_columns_preserved, generate_text, with_extra_columns

REFERENCES = {
    language: generate_text(900, 99, language) + " aaa" for language in ("aa", "bb")
}
PROFILES = [build_profile(*reference) for reference in REFERENCES.items()]


def cross_entropy(text: str, reference: str) -> float:
    text, reference = (
        " ".join(re.findall(r"[^\W\d]+", raw_text.lower())) + " "
        for raw_text in (text, reference)
    )
    bits, start = 0.0, 0
    while start < len(text):
        match_length = 0
        while (
            start + match_length < len(text)
            and text[start : start + match_length + 1] in reference
        ):
            match_length += 1
        bits += math.log2(len(reference) + 2) + 16 * (match_length == 0)
        start += max(match_length, 1)
    return bits / len(text)


def test_cross_entropy_matches_naive_greedy_parse(texts):
    corpus = [
        generate_text(300, 1),
        generate_text(5, 2, "bb").upper(),
        generate_text(90, 3) + " 42 ж " + generate_text(20, 4, "bb"),
        REFERENCES["aa"],
    ]
    corpus += [
        "",
        "a" * 3_000,
        f"{generate_text(70, 5)} {REFERENCES['bb'][100:1_900]} {generate_text(200, 6)}",
    ]
    for row in identify_language(texts(*corpus), PROFILES).where("score > 0").collect():
        bits, language = min(
            (cross_entropy(row.text, reference), name)
            for name, reference in REFERENCES.items()
        )
        assert (row.lang_pred, row.bits_per_char) == (language, pytest.approx(bits))


def test_identifies_language_of_held_out_documents(spark, data_root, documents):
    result = document_languages(spark, str(data_root / "sf0.01"))
    is_correct = values(
        result.where("held_out").join(documents, "doc_id"), "lang_pred = lang"
    )
    assert sum(is_correct) / len(is_correct) > 0.97
    assert "Exchange" not in plan(result)


def test_rejects_unknown_language_non_alphabetic_and_ambiguous_texts(texts):
    docs = texts(generate_text(40), "только чужие буквы здесь", "12 + 3 = 15", None)
    assert values(filter_by_language_score(docs, PROFILES), "doc_id") == [0]
    identical_profiles = [build_profile(name, REFERENCES["aa"]) for name in ("y", "x")]
    assert rows(
        identify_language(texts(generate_text(40)), identical_profiles),
        "lang_pred",
        "score",
    ) == [("x", 0.5)]


def test_handles_edge_case_rows_and_column_name_collisions(odd_documents):
    docs = with_extra_columns(odd_documents, "SCORE", "language")
    result = identify_language(docs, fit_languages(docs))
    assert values(result.where("lang_pred = 'und' AND score = 0"), "doc_id") == [
        3,
        4,
        5,
    ]
    assert values(result.where("lang_pred = 'aa' AND score > 0.9"), "doc_id") == [
        1,
        6,
        7,
        7,
        8,
        None,
    ]
    assert values(result.where("lang_pred = 'bb' AND score > 0.9"), "doc_id") == [2, 8]
    assert extra_columns_preserved(result, "language")


def test_language_is_undetermined_without_training_data(
    texts, no_documents, odd_documents
):
    assert values(
        identify_language(texts("word"), fit_languages(no_documents)), "lang_pred"
    ) == ["und"]
    assert identify_language(no_documents, PROFILES).collect() == []
    assert [
        profile.language for profile in fit_languages(odd_documents, max_passages=1)
    ] == ["aa", "bb"]
