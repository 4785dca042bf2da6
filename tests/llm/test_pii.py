"""All names, numbers, addresses and credentials in this module are synthetic test data."""

import hashlib
import random
import re

import pytest

from hopweave.llm.pii import find_personal_data, fit_span_classifier, redact
from hopweave.llm.queries import document_personal_data
from tests.helpers import plan, rows, values
from tests.llm.texts import extra_columns_preserved, generate_text, with_extra_columns


def luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + pos % 2), 10))
            for pos, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 14 <= len(digits) <= 19 and luhn(digits),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value, digits: 10 <= len(digits) <= 15,
    ),
}


def base_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def classifier(documents):
    return fit_span_classifier(documents)


def test_base_spans_match_reference_regexes(texts, classifier):
    rng = random.Random(0)
    parts = [
        *"@.-+_ (9😀\n",
        "a@b.c",
        "x",
        "1.2.3.4",
        "256",
        "0000000000007",
        "4111 1111 1111 1111",
        "+1 555 010 0199",
    ]
    corpus = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(1_500)]
    result = find_personal_data(texts("a@b.c_d@e.f", *corpus), classifier)
    for row in result.collect():
        assert [
            (span.kind, span.start, span.end) for span in row.spans if span.base
        ] == base_spans(row.text)
    assert not re.search("Python|Exchange", plan(result))


def test_query_checksum_and_counts_match_base_spans(spark, data_root, documents):
    for row in (
        document_personal_data(spark, str(data_root / "sf0.01"))
        .join(documents, "doc_id")
        .collect()
    ):
        expected = [":".join(map(str, span)) for span in base_spans(row.text)]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)
        assert [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_RULES
        ] == expected


def test_detects_additional_spans_using_context_and_gazetteers(texts, classifier):
    redactions = {
        "😀 Write to jo@example.org, or 10.0.0.1.": "😀 Write to [EMAIL], or [IP].",
        "Dear Maria Lopez, thanks.": "Dear [NAME], thanks.",
        "ask Dr. Xqen Varnoy today": "ask Dr. [NAME] today",
        "at 12 Elm Tree Road now": "at [ADDRESS] now",
        "call 415-555-0134": "call [LOCAL_PHONE]",
        "SSN 123-45-6789": "SSN [SSN]",
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
        "password=hunter2hunter2": "password=[SECRET]",
        "root@10.0.0.1": "[EMAIL]",
    }
    non_pii = [
        "the Apache License",
        "commit 9fceb02d0ae598e95dc970b74767f193",
        "4111111111111112",
        "000-12-3456",
    ]
    result = redact(texts(*redactions, *non_pii), classifier).orderBy("doc_id")
    assert [row.text for row in result.collect()] == [*redactions.values(), *non_pii]


def test_handles_long_character_runs_and_many_spans(texts, classifier):
    docs = texts(
        "7" * 200_000,
        "a" * 200_000 + " @",
        "a@b" + ".c" * 50_000,
        f"{generate_text(5)} a@b.io " * 4_000,
    )
    assert rows(find_personal_data(docs, classifier), "doc_id", "size(spans)") == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 4_000),
    ]
    assert values(redact(docs.where("doc_id = 3"), classifier), "text") == [
        f"{generate_text(5)} [EMAIL] " * 4_000
    ]


def test_handles_edge_case_rows_and_column_collisions(odd_documents, no_documents):
    docs = with_extra_columns(odd_documents, "spans", "kind", "features")
    model = fit_span_classifier(docs)
    result = find_personal_data(docs, model)
    assert values(result, "spans") == [[]] * 11 and extra_columns_preserved(
        result, "kind", "features"
    )
    assert rows(redact(docs, model)) == rows(docs)
    assert redact(no_documents, fit_span_classifier(no_documents)).collect() == []
