"""Finding and redacting personal data by weak supervision. Only built-in Spark functions touch the text.

Patterns propose candidate spans, and labelers vote on each. Expectation-maximisation estimates from the whole corpus
how reliable each labeler is. The resulting soft labels train a logistic span classifier, which has the last word.
Spans never leave their row, so no text is shuffled.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    flatten,
    format_string,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from hopweave.llm.columns import let, with_struct_fields
from hopweave.llm.pii_labelers import (
    PII_TYPES,
    LABELERS,
    AUX_FEATURES,
    PiiType,
    extract_aux_features,
    votes,
)
from hopweave.llm.weak_labels import LabelModel, fit_label_model, logistic

# Below 0.5, so a candidate on which every labeler abstains is more likely not PII.
_PII_PRIOR = 0.4
_CHARS_BEFORE, _CHARS_AFTER = 32, 2
_RIDGE, _NEWTON_STEPS = 0.1, 50


class SpanClassifier(NamedTuple):
    """Logistic weights for `PII_TYPES` and `LABELERS` + `AUX_FEATURES`, plus the label model used to train them."""

    reliabilities: LabelModel
    kind_weights: list[float]
    feature_weights: list[float]

    def probability(self, candidate: Column) -> Column:
        terms = [
            candidate["features"][i] * weight
            for i, weight in enumerate(self.feature_weights)
        ]
        return logistic(sum(terms, lit(self.kind_weights)[candidate["kind_no"]]))


def fit_span_classifier(docs: DataFrame, text: str = "text") -> SpanClassifier:
    """Train the span classifier on all candidate spans, without ground-truth labels.

    Only the count per combination of PII type, votes and auxiliary features is collected to the driver (at most
    175,000 combinations). If there are no candidates, the classifier falls back to a majority vote.
    """
    candidates = docs.select(inline_outer(_candidate_spans(col(text))))
    pattern_counts = sorted(
        candidates.groupBy("kind_no", "features").count().dropna().collect()
    )
    type_one_hot = np.eye(len(PII_TYPES))[[row.kind_no for row in pattern_counts]]
    features = np.array([row.features for row in pattern_counts]).reshape(
        -1, len(LABELERS) + len(AUX_FEATURES)
    )
    counts = np.array([row["count"] for row in pattern_counts])
    vote_matrix = features[:, : len(LABELERS)]
    label_model = fit_label_model(vote_matrix, counts, _PII_PRIOR)
    prior = np.repeat(
        [-0.5, 1.0, 0.0], [len(PII_TYPES), len(LABELERS), len(AUX_FEATURES)]
    )
    weights = _fit_logistic(
        np.hstack([type_one_hot, features]),
        label_model.posteriors(vote_matrix),
        counts,
        prior,
    )
    return SpanClassifier(
        label_model,
        weights[: len(PII_TYPES)].tolist(),
        weights[len(PII_TYPES) :].tolist(),
    )


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add `spans`, an array of (`kind`, `start`, `end`, `probability`, `base`) sorted by start, then `PII_TYPES` order.

    Offsets are 0-based, end-exclusive and in code points. Base spans are always included: email addresses, IPv4
    addresses with octets up to 255, 14 to 19 digits that pass the Luhn check, and `+` numbers of 10 to 15 digits.
    Candidates of other types are included if they score at least `min_probability` and are not contained in an earlier
    span. The whole text is searched; null and empty texts have no spans, and identical texts get identical spans.
    """
    return with_struct_fields(
        docs,
        struct(_detect_spans(col(text), classifier, min_probability).alias("spans")),
    )


def redact(
    docs: DataFrame,
    classifier: SpanClassifier,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Replace each span from `find_personal_data` with a placeholder such as `[EMAIL]`, merging overlapping spans.

    Texts without spans (including nulls) and all other columns are left unchanged.
    """

    def replace_spans(spans: Column, chars: Column, max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return array_join(transform(_range(start, end), lambda i: chars[i]), "")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= prev_end,
                concat(substring(prev_end, span["start"]), placeholder),
            )

        suffix = substring(array_max(max_ends), size(chars))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    def redact_text(spans: Column) -> Column:
        max_ends = _prefix_scan(spans["end"], greatest)
        redacted = let(
            split(text, ""),
            lambda chars: let(max_ends, lambda ends: replace_spans(spans, chars, ends)),
        )
        return when(size(spans) > 0, redacted).otherwise(col(text))

    return with_struct_fields(
        docs,
        struct(
            let(
                _detect_spans(col(text), classifier, min_probability), redact_text
            ).alias(text)
        ),
    )


def _detect_spans(
    text: Column, classifier: SpanClassifier, min_probability: float
) -> Column:
    type_names = lit([pii_type.name for pii_type in PII_TYPES])

    def score_candidate(candidate: Column) -> Column:
        return struct(
            type_names[candidate["kind_no"]].alias("kind"),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            classifier.probability(candidate).alias("probability"),
            candidate["base"].alias("base"),
        )

    def drop_nested(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: span["base"]
                | (i == 0)
                | (span["end"] > get(max_ends, i - 1)),
            )

        return let(_prefix_scan(spans["end"], greatest), filter_spans)

    is_non_base = lit([not pii_type.base for pii_type in PII_TYPES])
    eligible = F.filter(
        _candidate_spans(text),
        lambda candidate: candidate["base"] | is_non_base[candidate["kind_no"]],
    )
    scored = transform(sort_array(eligible), score_candidate)
    return let(
        F.filter(
            scored, lambda span: span["base"] | (span["probability"] >= min_probability)
        ),
        drop_nested,
    )


def _candidate_spans(text: Column) -> Column:
    """Return all candidate spans in a text as (`start`, `kind_no`, `end`, `base`, `features`) structs."""
    groups = []
    for prefilter in dict.fromkeys(pii_type.needs for pii_type in PII_TYPES):
        matches = array_compact(
            array(*[_find_matches(text, t) for t in PII_TYPES if t.needs == prefilter])
        )
        groups.append(when(text.rlike(prefilter), flatten(matches)))
    return flatten(array_compact(array(*groups)))


def _find_matches(text: Column, pii_type: PiiType) -> Column:
    """Return the candidate spans of one PII type, or null. Offsets are cumulative sums of match and gap lengths."""

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            value = values[i]
            after = F.left(gaps[i + 1], lit(_CHARS_AFTER))
            features = let(
                F.right(gaps[i], lit(_CHARS_BEFORE)),
                lambda before: concat(
                    votes(pii_type, value, before, after),
                    extract_aux_features(value, before),
                ),
            )
            return struct(
                (end - length(value)).alias("start"),
                lit(PII_TYPES.index(pii_type)).alias("kind_no"),
                end.alias("end"),
                (pii_type.check(value) if pii_type.base else lit(False)).alias("base"),
                features.alias("features"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            _prefix_scan(segment_lengths, lambda left, right: left + right), build_span
        )

    def spans_or_null(values: Column) -> Column:
        return when(
            size(values) > 0,
            let(split(text, pii_type.pattern), lambda gaps: build_spans(values, gaps)),
        )

    return let(regexp_extract_all(text, lit(pii_type.pattern), 0), spans_or_null)


def _range(start: Column, end: Column) -> Column:
    """The whole numbers from `start` up to but without `end`, which may be equal."""
    return array_remove(sequence(start, end), end)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an int array by doubling; appending one at a time would be quadratic."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(items) + 1).cast("int")), items, scan_step
        )

    return let(values.cast("array<int>"), scan)


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Minimise soft-target cross-entropy plus an L2 penalty towards `prior`, by Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return counts @ (
            np.logaddexp(0, log_odds) - targets * log_odds
        ) + _RIDGE / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    for _ in range(_NEWTON_STEPS):
        predicted = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (counts * (predicted - targets)) + _RIDGE * (
            weights - prior
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + _RIDGE * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            [weights, *(weights - step / 2**halvings for halvings in range(12))],
            key=loss,
        )
    return weights
