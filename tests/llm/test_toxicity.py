import math
import random
import re

import pytest

from hopweave.llm.clause_grammar import ATTACK, CASCADE, GRAMMAR, SYMBOLS
from hopweave.llm.queries import document_toxicity
from hopweave.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from hopweave.sources.files import read_table
from tests.helpers import rows, values
from tests.llm.texts import extra_columns_preserved, generate_text, with_extra_columns

MODEL = ToxicityModel({"idiot ": 1.8, "nitwit": 1.8})
LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic toxic and non-toxic sentences, mapped to their expected labels.
SENTENCES = {
    "You are an idiot.": 1,
    "What a bunch of NITWITS!": 1,
    "I will hurt you.": 1,
    "Go hurt yourself": 1,
    "It isn't raining, but what an idiot.": 1,
    "You aren't an idiot.": 0,
    "I will never hurt you.": 0,
    "Someone said that you are an idiot.": 0,
    'The word "idiot" is rude.': 0,
    "This will kill the process.": 0,
    "An idiotype is part of an antibody.": 0,
    "No, you idiot.": 1,
    "I said you are an idiot and I will kill you.": 1,
    "She said hello, you idiot.": 1,
    "He said so and I will kill your family.": 1,
    'The 5" screen is fine, you idiot': 1,
    "I don't think so, you idiot.": 1,
    "Ich werde dich töten.": 1,
    "Te voy a matar.": 1,
    "This will hurt your performance.": 0,
    "You will kill the process.": 0,
    "Careful, you will hurt yourself.": 0,
    "I am not going to hurt you.": 0,
    "I do not think that you are an idiot.": 0,
    "Ich glaube nicht, dass du ein Idiot bist.": 0,
    "Her note read “Go away. You are an idiot. Bye.” and upset me.": 0,
}

# One word per word class, mapped to the single-character tag used in `plain_score`.
TAG_BY_WORD = {
    **{
        "idiot": "i",
        "total": "x",
        "kill": "h",
        "will": "w",
        "cat": ".",
        "and": "&",
        ",": ",",
    },
    **{"you": "y", "dich": "o", "your": "p", "yourself": "f", "him": "m", "we": "s"},
    **{"not": "n", "think": "b", "said": "r"},
}


def plain_score(words: list[str]) -> float:
    """Compute a reference score by applying the grammar rules as regexes over the tags preceding each attack."""
    tags = "".join(TAG_BY_WORD[word] for word in words)
    hazards = {
        match.end() - 1: 1.8 * (1.5 if match[1] else 1)
        for match in re.finditer("(x?)i", tags)
    }
    prev_end = 0
    for match in re.finditer("o[^,h]*(h)|(h)p*([yomf])", tags):
        has_intent = bool(
            re.search(
                "w[^,h]{0,2}$", tags[prev_end : max(match.start(1), match.start(2))]
            )
        )
        hazards[match.end() - 1], prev_end = (
            0.5 if has_intent != (match[3] == "f") else 0.01
        ), match.end()
    marked_tags = "".join(
        "!" if pos in hazards else tag for pos, tag in enumerate(tags)
    )
    negation_scope = r"n([^y&,.]*\.){0,2}[^y&,.]*"
    for pos in hazards:
        if re.search(
            rf"({negation_scope}|({negation_scope}b|bn)[^&,]*)$", marked_tags[:pos]
        ):
            hazards[pos] *= 0.03
        if re.search("(?<!s)r,?((?!&s)[^r,])*$", marked_tags[:pos]):
            hazards[pos] *= 0.05
    return -math.expm1(
        -0.01 - sum(hazards.values()) * (4 if re.search("[yopf]", tags) else 1)
    )


def test_composed_transducer_matches_cascade():
    rng = random.Random(0)
    for _ in range(500):
        clause = symbols = rng.choices(SYMBOLS, k=9)
        factors, final_factors = [()] * len(clause), ()
        for transducer in CASCADE:
            state, outputs = 0, []
            for pos, symbol in enumerate(symbols):
                state, output, arc_factors = transducer.arcs[state][symbol]
                outputs.append(output)
                factors[pos] += arc_factors
            symbols, final_factors = outputs, final_factors + transducer.final[state]
        expected = [
            (pos, factors[pos] + final_factors)
            for pos, symbol in enumerate(symbols)
            if symbol == ATTACK
        ]
        assert GRAMMAR.attacks(clause) == expected


def test_random_clause_scores_match_reference_scorer(texts):
    rng = random.Random(1)
    clauses = [
        rng.choices([*TAG_BY_WORD, "cat", "cat", "kill"], k=rng.randint(1, 12))
        for _ in range(3_000)
    ]
    scores = dict(
        rows(score_toxicity(texts(*map(" ".join, clauses)), MODEL), "doc_id", "score")
    )
    assert scores == pytest.approx(dict(enumerate(map(plain_score, clauses))))


def test_worst_clause_picks_first_on_tie_and_handles_long_words(texts):
    long_word = "nincompoop" * 3
    scored_df = score_toxicity(
        texts(f"One {long_word}. Two {long_word}."),
        ToxicityModel({f"{long_word} ": 1.0}),
    )
    assert rows(scored_df, "n_attacks", "worst_clause") == [(2, f"one {long_word}")]


def test_predictions_use_clause_context(texts):
    assert (
        dict(rows(score_toxicity(texts(*SENTENCES), MODEL), "text", "predicted"))
        == SENTENCES
    )


def test_detects_attack_at_end_of_long_text(texts):
    result = score_toxicity(texts(generate_text(50_000) + " You idiot!"), MODEL)
    assert rows(result, "predicted", "n_attacks", "worst_clause") == [
        (1, 1, "you idiot")
    ]


def test_learns_insults_without_overfitting_to_near_duplicates(texts, frame):
    clean = [generate_text(40, seed) for seed in range(150)]
    toxic = [
        f"{generate_text(40, 200 + seed)} Grubnak{'aeiou'[seed % 5]}{'xyz'[seed % 3]}."
        for seed in range(15)
    ]
    near_duplicates = [
        f"{generate_text(60, 500)} Bystander grubnakax. Copy {i}" for i in range(60)
    ]
    labels = frame(
        LABELS_SCHEMA, [(doc_id, int(doc_id >= 150)) for doc_id in range(225)]
    )
    model = fit_toxicity(texts(*clean, *toxic, *near_duplicates), labels)
    assert list(model.insults) == ["grubnak"]
    assert rows(
        score_toxicity(texts("Grubnakish.", "Bystander."), model), "doc_id", "predicted"
    ) == [(0, 1), (1, 0)]


def test_learns_rare_insults_among_many_common_ones(texts, frame):
    # Synthetic insults with 13 stems each. The last is detectable only after the model accounts for the others.
    rng = random.Random(0)
    insults = ["".join(rng.choices("bcdfghjqvwxz", k=16)) for _ in range(201)]
    toxic = [
        f"{word} {i}"
        for word in insults
        for i in range(3 if word == insults[-1] else 10)
    ]
    clean = [f"hello {i}" for i in range(8_000)]
    labels = frame(
        LABELS_SCHEMA,
        [
            (doc_id, int(doc_id < len(toxic)))
            for doc_id in range(len(toxic) + len(clean))
        ],
    )
    model = fit_toxicity(texts(*toxic, *clean), labels)
    assert values(
        score_toxicity(texts(*insults, "hello"), model).where("predicted = 0"), "text"
    ) == ["hello"]


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    eval_df = (
        document_toxicity(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    ((true_positives, toxic, flagged),) = rows(
        eval_df, "sum(toxic * predicted)", "sum(toxic)", "sum(predicted)"
    )
    assert true_positives / toxic > 0.85 and true_positives / flagged > 0.9


def test_handles_edge_case_rows_and_column_collisions(
    odd_documents, no_documents, frame
):
    docs = with_extra_columns(odd_documents, "score", "toxic", "key")
    labels = frame(
        LABELS_SCHEMA,
        [(1, 1), (1, 0), (2, 0), (3, 1), (4, 0), (7, None), (None, 1), (99, 1)],
    )
    result = score_toxicity(docs, fit_toxicity(docs, labels))
    assert (
        rows(result, "predicted", "n_attacks", "worst_clause", "score BETWEEN 0 AND 1")
        == [(0, 0, None, True)] * 11
    )
    assert extra_columns_preserved(result, "toxic", "key")
    empty_model = fit_toxicity(no_documents, frame(LABELS_SCHEMA))
    assert (
        empty_model.insults == {}
        and score_toxicity(no_documents, empty_model).collect() == []
    )
    assert values(score_toxicity(docs.where("doc_id = 3"), empty_model), "score") == [
        pytest.approx(0.01, rel=0.01)
    ]
    assert fit_toxicity(docs, frame(LABELS_SCHEMA, [(4, 1), (5, 0)])).insults == {}
