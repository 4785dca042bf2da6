"""Tests for the news pipeline. The inline articles, questions and model responses are synthetic."""

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import crc32, lit

from hopweave.domains.news import answers, entities, extraction, metadata, refresh
from hopweave.domains.news.chunks import chunk_articles
from hopweave.domains.news.corpus import (
    get_latest_articles,
    get_latest_extractions,
    entity_key,
)
from hopweave.sources.files import read_table
from hopweave.streaming.feeds import replay, stream_files
from tests.helpers import sorted_null_safe, most_rows_made, rows, values

ARTICLES_SCHEMA = """fetch_id bigint, url string, outlet string, body string,
    extractions array<struct<entity: string, entity_type: string, relation: string, target: string, fact: string>>,
    title string, author string, category string, published_at timestamp"""


@pytest.fixture
def fetches(frame):
    """Return a factory that builds sequentially numbered fetches from (url, outlet, body, extractions) tuples."""
    return lambda *articles: frame(
        ARTICLES_SCHEMA,
        [(n, *article, None, " ", None, None) for n, article in enumerate(articles)],
    )


def note(entity: str, fact: str | None = None, **fields) -> dict:
    return {"entity": entity, "fact": fact, **fields}


def test_chunking_packs_paragraphs_up_to_max_chars(frame):
    bodies = [
        ("a", "\n\n𝒜𝒜𝒜𝒜\n\n\n\nb\nbb\n\nc\n\n" + "d" * 11 + "\n\ne"),
        ("b", "\n\n"),
        ("c", None),
    ]
    chunks = chunk_articles(frame("url string, body string", bodies), max_chars=10)
    assert rows(chunks, "chunk_no", "chunk_text") == [
        (1, "𝒜𝒜𝒜𝒜\n\nb\nbb"),
        (2, "c"),
        (3, "d" * 11),
        (4, "e"),
    ]


def test_metadata_graph_validates_checksum_and_assigns_stable_doc_ids(fetches, store):
    corpus = fetches(
        ("z", " Post ", "", []), ("a", "Post", "", []), ("z", "Times", "", [])
    )
    checksum = metadata.compute_corpus_checksum(corpus)
    with pytest.raises(metadata.ChecksumMismatchError):
        metadata.build_metadata_graph(
            corpus.withColumn("body", lit("edited")), store, checksum
        )
    assert store.names() == []

    metadata.build_metadata_graph(corpus.repartition(3), store, checksum)
    assert rows(store["Article"], "doc_id", "url") == [
        ("article_00000", "z"),
        ("article_00001", "a"),
    ]
    assert rows(store["Source"], "element_id", "doc_id") == [
        ("Source[Post]", "article_00001"),
        ("Source[Times]", "article_00000"),
    ]
    assert (
        rows(store["vertices"], "count(doc_id)"),
        rows(store["edges"], "count(doc_id)"),
    ) == ([(4,)], [(2,)])
    assert rows(
        store["manifest"], "input_checksum", "counts.Article", "counts.WRITTEN_BY"
    ) == [(checksum, 2, 0)]


def test_writes_claim_vertices_and_preserves_raw_relations(fetches, store):
    annotations = [
        note("Acme", "Acme grew."),
        note(" ACME ", "Acme grew."),
        note("Acme", relation="bought", target="Zed"),
    ]
    entities.write_facts(fetches(("u", "Post", "So: Acme grew.", annotations)), store)
    claims = (
        store["STATES"]
        .join(store["Claim"].select("fact_id", "span_start"), "fact_id")
        .join(store["ABOUT"], "fact_id")
    )
    assert rows(claims, "url", "span_start", "entity_key") == [("u", 4, "acme")]
    assert rows(store["relation"], "label", "raw_relation") == [
        ("RELATED_TO", "bought")
    ]


@pytest.mark.parametrize("deliveries", [1, 3])
def test_refresh_processes_changed_bodies_only(fetches, store, tmp_path, deliveries):
    bodies = [("a", "x"), ("b", None), ("a", "y"), ("b", ""), ("a", "x"), ("a", "x")]
    corpus = fetches(
        *[
            (url, None, body, [note("E")] * (n + 1))
            for n, (url, body) in enumerate(bodies)
        ]
    )
    for stream in replay(corpus, "fetch_id", str(tmp_path / "inbox"), deliveries):
        refresh.start_refresh_stream(stream, store).awaitTermination()
    assert rows(refresh.build_refresh_report(store).drop("content_hash")) == [
        ("a", 4, 3, 4, 5),
        ("b", 2, 1, 1, 2),
    ]
    assert store["extraction"].where("url = 'b'").count() == 2


def test_refresh_handles_late_and_duplicate_fetches(spark, fetches, store, tmp_path):
    corpus = fetches(
        *[("a", None, body, [note("E")] * (n + 1)) for n, body in enumerate("xyx")]
    )

    def ingest_fetches(fetch_ids: str, **options) -> None:
        corpus.where(f"fetch_id IN ({fetch_ids})").write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        stream = stream_files(spark, str(tmp_path / "inbox"), corpus.schema)
        refresh.start_refresh_stream(stream, store, **options).awaitTermination()

    ingest_fetches("0, 2")
    with pytest.raises(StreamingQueryException, match="out of order"):
        ingest_fetches("1")
    ingest_fetches("0", archive=corpus)
    assert rows(refresh.build_refresh_report(store).drop("content_hash")) == [
        ("a", 3, 3, 2, 3)
    ]


def test_validates_model_responses(frame):
    def load_model():
        def generate_response(prompt: str) -> str:
            passage = json.loads(prompt.splitlines()[-1])["passage"]
            extractions = [
                {
                    "entity": passage.split()[0],
                    "entity_type": "Person",
                    "fact": passage,
                },
                {"entity": " "},
            ]
            return (
                json.dumps({"extractions": extractions})
                if passage[0].isupper()
                else "Sorry, no."
            )

        return lambda prompts: [generate_response(prompt) for prompt in prompts]

    chunks = frame(
        "url string, chunk_no int, chunk_text string",
        [("u", 1, 'Ada said\n"hi".'), ("u", 2, "nothing")],
    )
    valid_df, failed_df = extraction.extract_with_model(chunks, load_model)
    assert rows(valid_df) == [("u", 1, "Ada", "Person", None, None, 'Ada said\n"hi".')]
    assert rows(failed_df, "chunk_no", "reply") == [(2, "Sorry, no.")]


def test_statistical_extraction_learns_entity_types_and_relations(frame, fetches):
    acquisition = {"entity_type": "Organization", "relation": "acquired"}
    examples = [
        note("Acme", f"Acme bought {name}.", target=name, **acquisition)
        for name in ("Bolt", "Cog", "Dyne")
    ]
    text = "Yesterday Acme bought Nova Labs. It rained yesterday.\nAcme grew 2.5 percent. Ada Byron met Acme"
    chunks = frame(
        "url string, chunk_no int, chunk_text string",
        [("u", 1, text), ("u", 2, "..."), ("u", 3, None)],
    )
    result_df = extraction.extract_with_statistics(
        chunks, get_latest_extractions(fetches(("t", None, None, examples)))
    )
    assert rows(result_df.drop("url", "chunk_no")) == sorted_null_safe(
        [
            (
                "Acme",
                "Organization",
                "ACQUIRED",
                "Nova Labs",
                "Yesterday Acme bought Nova Labs.",
            ),
            ("Nova Labs", "Other", None, None, None),
            ("Acme", "Organization", None, None, "Acme grew 2.5 percent."),
            ("Ada Byron", "Other", "RELATED_TO", "Acme", "Ada Byron met Acme"),
            ("Acme", "Organization", None, None, None),
        ]
    )


def test_infers_unseen_entity_types_from_tokens_and_context(frame, fetches):
    examples = [
        note(f"{name} Labs", f"{name} Labs grew.", entity_type="Organization")
        for name in ("Ax", "By", "Cu")
    ]
    examples += [
        note(name, f"They flew to {name}.", entity_type="Location")
        for name in ("Rome", "Lima")
    ]
    examples += [
        note(name, f"{name} said so.", entity_type="Person")
        for name in ("Al Ba", "Bo Ca")
    ]
    text = "They praised Nova Labs. They moved to Oslo. Ada Byron said nothing."
    chunks = frame("url string, chunk_no int, chunk_text string", [("u", 1, text)])
    result_df = extraction.extract_with_statistics(
        chunks, get_latest_extractions(fetches(("t", None, None, examples)))
    )
    expected = {"Ada Byron": "Person", "Nova Labs": "Organization", "Oslo": "Location"}
    assert dict(rows(result_df, "entity", "entity_type")) == expected


def test_extraction_agrees_with_held_out_annotations(spark, data_root):
    articles = read_table(spark, str(data_root / "sf0.1"), "articles")
    is_held_out = crc32("url") % 4 == 0
    chunks = chunk_articles(get_latest_articles(articles.where(is_held_out), "body"))
    extracted = extraction.extract_with_statistics(
        chunks, get_latest_extractions(articles.where(~is_held_out))
    )
    predicted = {
        (url, key): label
        for url, key, label in rows(
            extracted.select("url", entity_key("entity"), "entity_type")
        )
    }
    annotations = rows(
        get_latest_extractions(articles.where(is_held_out)),
        "url",
        "entity_key",
        "target_key",
        "entity_type",
    )
    ground_truth = {(url, key) for url, *keys, _ in annotations for key in keys if key}
    type_matches = [
        predicted[url, key] == label
        for url, key, _, label in annotations
        if (url, key) in predicted
    ]
    assert len(ground_truth & set(predicted)) / len(ground_truth) > 0.85
    assert len(ground_truth & set(predicted)) / len(predicted) > 0.85
    assert sum(type_matches) / len(type_matches) > 0.6


def test_answers_traverse_relations_and_cite_only_supporting_articles(frame, fetches):
    corpus = fetches(
        (
            "p1",
            "Post",
            "",
            [
                note("Acme", "Acme recalled the kettle."),
                note("Zed", "Zed won the cup."),
            ],
        ),
        (
            "p2",
            "Post",
            "",
            [
                note("Zed", "Zed lost the final."),
                note("Solo", "Solo recalled a kettle."),
            ],
        ),
        ("p3", "Post", "", [note("Acme", "Acme bought Bolt Inc.", target="Bolt Inc")]),
        (
            "t1",
            "Times",
            "",
            [note("Acme"), note("Zed"), note("Cy", "Cy sued Acme.", target="Acme")],
        ),
        ("t2", "Times", "", [note("Ada", "Ada founded Acme.", target="Acme")]),
    )
    question_rows = [
        (1, "Post", "Times", "Who recalled the kettle? Reply only yes."),
        (2, "Post", "Times", None),
        (3, "Post", None, "Who recalled the kettle?"),
        (4, "Post", "Times", "Who bought Bolt Inc?"),
        (5, "Post", "Times", "Who founded the firm that bought Bolt Inc?"),
        (6, "Post", "Times", "Who knows?"),
    ]
    result_df = answers.answer_questions(
        frame(
            "question_id bigint, outlet_a string, outlet_b string, question string",
            question_rows,
        ),
        corpus,
    )
    assert rows(result_df.drop("support")) == [
        (1, "acme", False, 0, ["Acme recalled the kettle."], ["p1"], ["reply only"]),
        (2, None, True, None, [], [], []),
        (3, None, True, None, [], [], []),
        (4, "acme", False, 1, ["Acme bought Bolt Inc."], ["p3"], []),
        (
            5,
            "ada",
            False,
            2,
            ["Acme bought Bolt Inc.", "Ada founded Acme."],
            ["p3", "t2"],
            [],
        ),
        (6, None, True, None, [], [], []),
    ]
    assert values(result_df.where("support > 0"), "question_id") == [1, 4, 5]


def test_traversal_starts_from_full_entity_names_of_any_length(frame, fetches):
    short_name = "The Royal Bank of New Avalon"
    long_name = " ".join(["The", *(f"Part{i}" for i in range(39))])
    buyers = {
        short_name: "Acme",
        long_name: "Zed",
        "The Royal Bank of Old Avalon": "Cy",
    }
    annotations = [
        note(buyer, f"{buyer} bought {name}.", target=name)
        for name, buyer in buyers.items()
    ]
    names = [
        short_name,
        long_name,
        "the Royal Bank of New Camelot",
        "the Royal Bank of New",
    ]
    question_rows = [
        (i, "Post", "Times", f"Who bought {name}?") for i, name in enumerate(names)
    ]
    questions = frame(
        "question_id bigint, outlet_a string, outlet_b string, question string",
        question_rows,
    )
    result_df = answers.answer_questions(
        questions, fetches(("p1", "Post", "", annotations))
    )
    expected = [(0, "acme", 1), (1, "zed", 1), (2, None, None), (3, None, None)]
    assert rows(result_df, "question_id", "answer", "hops") == expected


def test_common_term_does_not_cause_join_explosion(spark, frame, fetches):
    num_entities = 400
    facts = [note(f"E{i}", f"It sells item{i}.") for i in range(num_entities)]
    question_rows = [
        (i, "Post", "Times", f"Who sells item{i}?") for i in range(num_entities)
    ]
    questions = frame(
        "question_id bigint, outlet_a string, outlet_b string, question string",
        question_rows,
    )
    with most_rows_made(spark) as get_max_rows:
        result_df = answers.answer_questions(
            questions, fetches(("p", "Post", "", facts), ("t", "Times", "", facts))
        )
        assert dict(rows(result_df, "question_id", "answer")) == {
            i: f"e{i}" for i in range(num_entities)
        }
    assert get_max_rows() < 20 * num_entities


def test_aggregates_question_support_across_outlet_pairs(frame, fetches):
    corpus = fetches(
        ("p", "Post", "", [note("Acme", "red round"), note("Zed", "big old")]),
        ("t", "Times", "", [note("Bolt", "flat green"), note("Zed", "loud fast")]),
    )
    text = "red round big old flat green loud fast"
    question_rows = [
        (1, "Post", "Post", text),
        (1, "Times", "Times", text),
        (2, "Post", "Post", text),
    ]
    questions = frame(
        "question_id bigint, outlet_a string, outlet_b string, question string",
        question_rows,
    )
    result_df = answers.answer_questions(questions, corpus)
    assert rows(result_df, "question_id", "answer", "citations") == [
        *[(1, "zed", ["p", "t"])] * 2,
        (2, "acme", ["p"]),
    ]
