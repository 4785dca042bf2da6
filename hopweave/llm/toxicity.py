"""Toxicity scoring based on the clauses matched by a weighted finite-state grammar.

Each attack adds a hazard: its insult's weight times the factors of its clause, such as being aimed at the reader,
negated or reported speech. A text's score is 1 - exp(-hazard), the probability that at least one attack makes it toxic.
Labelled data is used to learn the insult lexicon, in any language, and to tune the factors.
"""

import math
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    expr,
    inline_outer,
    sort_array,
    struct,
    xxhash64,
)

from hopweave.llm.batches import chunked_udf, decoded, owners, struct_array
from hopweave.llm.clause_grammar import (
    DEFAULT_FACTORS,
    LETTERS_PATTERN,
    Attack,
    ClauseParser,
    candidate_stems,
)
from hopweave.llm.columns import with_struct_fields
from hopweave.llm.shingles import ShingleConfig
from hopweave.plans.staging import stage

THRESHOLD = 0.7

# Prior hazard of an insult: one plain insult makes a text toxic with probability about 5/6.
_INSULT_HAZARD = 1.8
# Candidate weights for the grid search.
_WEIGHT_GRID = np.geomspace(1e-4, 8, 72)
# Standard deviation of the prior on a weight, in natural log space.
_PRIOR_STDDEV = 1.5
_FITTING_SWEEPS = 4
# An insult's likelihood ratio must exceed the number of candidate stems, capped at this value.
_DECISIVE_ODDS = 2_000
# A word is high-confidence if its standalone gain exceeds this multiple of the chance-level gain.
_HIGH_CONFIDENCE_FACTOR = 1.5
# Number of smallest shingle hashes kept per example. Examples that share any of them are near-duplicates.
_MIN_SHINGLES = 3


class ToxicityModel(NamedTuple):
    """The hazard of each case-folded insult stem, the grammar's factors, and the hazard of a text without attacks."""

    insults: Mapping[str, float]
    factors: Mapping[str, float] = DEFAULT_FACTORS
    background: float = 0.01

    def hazard(self, attack: Attack) -> float:
        return self.insults.get(attack.stem, 1.0) * math.prod(
            self.factors[name] for name in attack.factors
        )


class _StemGain(NamedTuple):
    """The log-likelihood gain from adding a stem at its best weight."""

    stem: str
    gain: float
    weight: float


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if `score` >= `threshold`, else 0), `n_attacks` and `worst_clause`.

    Every clause in the text is scored. `worst_clause` is the case-folded clause with the highest-hazard attack, with
    ties going to the first. Null, empty and harmless texts get the background score and a null clause. Scoring is
    deterministic and needs no shuffle.
    """
    scorer_bc = docs.sparkSession.sparkContext.broadcast(
        (model, ClauseParser(model.insults))
    )

    def match_clauses(texts: pa.Array) -> pa.Array:
        local_model, parser = scorer_bc.value
        parsed = [list(parser.parse(text)) for text in decoded(texts)]
        scores = -np.expm1(
            [
                -local_model.background - sum(map(local_model.hazard, attacks))
                for attacks in parsed
            ]
        )
        worst_clauses = [
            max(attacks, key=local_model.hazard).clause.strip() if attacks else None
            for attacks in parsed
        ]
        return struct_array(
            score=scores,
            predicted=(scores >= threshold).astype(np.int32),
            n_attacks=pa.array(map(len, parsed), pa.int64()),
            worst_clause=pa.array(worst_clauses, pa.string()),
        )

    result_type = "score double, predicted int, n_attacks bigint, worst_clause string"
    return with_struct_fields(docs, chunked_udf(match_clauses, result_type)(text_col))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit the insult lexicon and weights on the texts in `docs` that `labels` marks as 1 (toxic) or 0.

    At most `max_examples` labelled keys are sampled by hash. Every word stem over-represented in toxic texts is
    evaluated, and the lexicon grows until no stem has enough gain. Rows with a null key, text or label are ignored, a
    key with conflicting labels is toxic, and near-duplicates count once. Unless both classes are present, the model
    detects only threats.
    """
    labelled = labels.select(
        col(key_col).alias("key"), (col(label_col).cast("int") == 1).alias("toxic")
    ).dropna()
    hash_ordered = (
        labelled.groupBy("key")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("key"), "key")
    )
    texts = docs.select(col(key_col).alias("key"), col(text_col).alias("text")).dropna()
    examples = _drop_near_duplicates(
        texts.join(broadcast(hash_ordered.limit(max_examples)), "key").drop("key")
    )
    num_toxic, num_examples = examples.select(count_if("toxic"), count("*")).first()
    if num_toxic in (0, num_examples):
        return ToxicityModel({})
    stems = _candidate_stems(examples, num_toxic / num_examples)
    return _fit_weights(examples, _select_insults(examples, stems))


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates so that rare words in a heavily duplicated toxic text aren't mistaken for insults."""
    examples = stage(sample.distinct().withColumn("order", xxhash64("text", "toxic")))
    min_hashes = explode_outer(
        F.slice(ShingleConfig().shingles("text"), 1, _MIN_SHINGLES)
    )
    min_order = F.min("order").over(Window.partitionBy("toxic", "shingle"))
    signatures = examples.select(
        "order", "toxic", min_hashes.alias("shingle")
    ).withColumn("first", min_order)
    return examples.join(
        broadcast(stage(signatures.where("order > first").select("order"))),
        "order",
        "left_anti",
    )


def _stems(text: str) -> list[str]:
    """Return the stems of each distinct word, so that a stem occurs once per word form."""
    return [
        stem
        for word in set(LETTERS_PATTERN.findall(text.casefold()))
        for stem in candidate_stems(word)
    ]


def _candidate_stems(examples: DataFrame, base_rate: float) -> DataFrame:
    """Return each `stem` whose texts have a toxic rate above `base_rate`, with its `toxic_uses` and `clean_times`."""

    def count_stems(texts: pa.Array) -> pa.Array:
        entry_type = pa.struct([("stem", pa.string()), ("times", pa.int32())])
        return pa.array(
            [list(Counter(_stems(text)).items()) for text in decoded(texts)],
            pa.list_(entry_type),
        )

    stem_counts = chunked_udf(count_stems, "array<struct<stem: string, times: int>>")(
        "text"
    )
    occurrences = examples.select("order", "toxic", inline_outer(stem_counts))
    totals = occurrences.groupBy("stem").agg(
        (count_if("toxic") > count("*") * base_rate).alias("leans_toxic"),
        expr("sum(if(toxic, 0, times)) AS clean_times"),
    )
    toxic_uses = sort_array(collect_list(struct("order", "times"))).alias("toxic_uses")
    return stage(
        occurrences.where("toxic")
        .groupBy("stem")
        .agg(toxic_uses)
        .join(totals.where("leans_toxic"), "stem")
    )


def _filter_stems_by_gain(
    candidates: DataFrame, sort_keys: np.ndarray, hazards: np.ndarray, min_gain: float
) -> list[str]:
    """Return the candidate stems whose gain at their best weight exceeds `min_gain`, given the examples' hazards."""

    def compute_best_gains(toxic_uses: pa.Array, clean_counts: pa.Array) -> pa.Array:
        occurrences = toxic_uses.flatten()
        stem_ids = owners(toxic_uses.offsets.to_numpy())
        base_hazards = hazards[
            np.searchsorted(sort_keys, occurrences.field("order").to_numpy())
        ]
        counts = occurrences.field("times").to_numpy()
        base_probs = -np.expm1(-base_hazards)
        best_gains = np.full(len(toxic_uses), -np.inf)
        for weight, log_prior in zip(
            _WEIGHT_GRID, _log_prior(_INSULT_HAZARD), strict=True
        ):
            toxic_gains = np.bincount(
                stem_ids,
                np.log(-np.expm1(-base_hazards - weight * counts) / base_probs),
            )
            best_gains = np.maximum(
                best_gains, toxic_gains - weight * clean_counts.to_numpy() + log_prior
            )
        return pa.array(best_gains)

    gain = chunked_udf(compute_best_gains, "double")("toxic_uses", "clean_times")
    return [
        row.stem for row in candidates.where(gain > min_gain).select("stem").collect()
    ]


def _collect_occurrences(
    examples: DataFrame, stems: list[str]
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Map each stem to the indices of the examples that contain it and its number of word forms in each."""
    if not stems:
        return {}
    stem_to_id = {stem: idx for idx, stem in enumerate(stems)}

    def count_stems(texts: pa.Array) -> pa.Array:
        counters = [
            Counter(stem_to_id[stem] for stem in _stems(text) if stem in stem_to_id)
            for text in decoded(texts)
        ]
        entry_type = pa.struct([("stem", pa.int32()), ("times", pa.int32())])
        return pa.array(
            [sorted(counter.items()) for counter in counters], pa.list_(entry_type)
        )

    stem_counts = chunked_udf(count_stems, "array<struct<stem: int, times: int>>")(
        "text"
    )
    _, example_ids, matches = _collect_matches(examples, stem_counts)
    stem_ids = matches.field("stem").to_numpy()
    counts = matches.field("times").to_numpy()
    rows_by_stem = np.split(
        np.argsort(stem_ids, kind="stable"), np.cumsum(np.bincount(stem_ids))[:-1]
    )
    return {
        stem: (example_ids[rows], counts[rows])
        for stem, rows in zip(stems, rows_by_stem, strict=True)
    }


def _collect_matches(
    examples: DataFrame, matches: Column
) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """Collect the example labels, the example index of each match, and the flattened `matches` to the driver."""
    table = (
        examples.select("order", "toxic", matches.alias("matches"))
        .toArrow()
        .sort_by("order")
    )
    match_lists = table["matches"].combine_chunks()
    return (
        table["toxic"].to_numpy(),
        match_lists.value_parent_indices().to_numpy(),
        match_lists.flatten(),
    )


def _select_insults(examples: DataFrame, candidates: DataFrame) -> ToxicityModel:
    """Seed the lexicon with high-confidence whole words, then greedily add the stem with the highest likelihood gain.

    A toxic text explained by a selected insult adds little gain to other stems, which excludes words that merely
    co-occur with insults. A stem's gain must exceed chance level, and ties go to the longest stem. Only stems with
    enough gain are collected; once those are exhausted, all candidates are rescored against the updated hazards.
    """
    labelled = examples.select("order", "toxic").toArrow().sort_by("order")
    sort_keys, is_toxic = (column.to_numpy() for column in labelled.columns)
    hazards = np.zeros(len(is_toxic))
    insults = {}
    occurrences = {}
    gain_threshold = math.log(min(candidates.count(), _DECISIVE_ODDS) + 1)

    def estimate_background() -> float:
        unmatched_labels = is_toxic[hazards == 0]
        return -math.log1p(
            -(unmatched_labels.sum() + 0.5) / (len(unmatched_labels) + 1)
        )

    def rank_stems(stems: list[str]) -> list[_StemGain]:
        occurrences.update(
            _collect_occurrences(
                examples, [stem for stem in stems if stem not in occurrences]
            )
        )
        background, gains = estimate_background(), []
        for stem in stems:
            example_ids, counts = occurrences[stem]
            baseline = hazards[example_ids] + background
            labels = is_toxic[example_ids]
            scores = _log_likelihood(
                baseline + _WEIGHT_GRID[:, None] * counts, labels
            ) + _log_prior(_INSULT_HAZARD)
            gains.append(
                _StemGain(
                    stem,
                    scores.max() - _log_likelihood(baseline, labels),
                    float(_WEIGHT_GRID[scores.argmax()]),
                )
            )
        return sorted(
            gains, key=lambda item: (-item.gain, -len(item.stem.strip()), item.stem)
        )

    def find_eligible_stems(min_gain: float) -> list[str]:
        stems = _filter_stems_by_gain(
            candidates, sort_keys, hazards + estimate_background(), min_gain
        )
        return [stem for stem in stems if stem not in insults]

    def add_to_lexicon(candidate: _StemGain) -> None:
        example_ids, counts = occurrences[candidate.stem]
        insults[candidate.stem] = candidate.weight
        hazards[example_ids] += candidate.weight * counts

    for seed in rank_stems(
        find_eligible_stems(_HIGH_CONFIDENCE_FACTOR * gain_threshold)
    ):
        # Insults tend to co-occur, so a high-confidence word needs no marginal gain as long as it doesn't hurt the fit.
        if seed.stem.endswith(" "):
            (rescored,) = rank_stems([seed.stem])
            if rescored.gain > -1:
                add_to_lexicon(rescored)
    while ranked := rank_stems(find_eligible_stems(gain_threshold)):
        while ranked:
            add_to_lexicon(ranked[0])
            ranked = [
                item
                for item in rank_stems([item.stem for item in ranked[1:]])
                if item.gain > gain_threshold
            ]
    return ToxicityModel(insults, background=estimate_background())


def _fit_weights(examples: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Parse the examples with the grammar and fit maximum a posteriori weights by coordinate ascent."""
    parser = ClauseParser(model.insults)
    weights = np.array([*model.insults.values(), *model.factors.values()])
    priors = [*(_INSULT_HAZARD for _ in model.insults), *model.factors.values()]
    stem_to_ids = {stem: [idx] for idx, stem in enumerate(model.insults)}
    factor_to_id = {
        name: idx for idx, name in enumerate(model.factors, len(model.insults))
    }

    def count_attacks(texts: pa.Array) -> pa.Array:
        def get_weight_ids(attack: Attack) -> tuple[int, ...]:
            return (
                *stem_to_ids.get(attack.stem, []),
                *map(factor_to_id.get, attack.factors),
            )

        counters = [
            Counter(map(get_weight_ids, parser.parse(text))) for text in decoded(texts)
        ]
        entry_type = pa.struct(
            [("weights", pa.list_(pa.int32())), ("times", pa.int32())]
        )
        return pa.array(
            [sorted(counter.items()) for counter in counters], pa.list_(entry_type)
        )

    attack_counts = chunked_udf(
        count_attacks, "array<struct<weights: array<int>, times: int>>"
    )("text")
    is_toxic, example_ids, attacks = _collect_matches(examples, attack_counts)
    weight_id_lists = attacks.field("weights")
    attack_ids = weight_id_lists.value_parent_indices().to_numpy()
    weight_ids = weight_id_lists.flatten().to_numpy()
    hazards = attacks.field("times").to_numpy().astype(float)
    background = model.background
    np.multiply.at(hazards, attack_ids, weights[weight_ids])

    for _ in range(_FITTING_SWEEPS):
        for idx in np.unique(weight_ids):
            affected_attacks = attack_ids[weight_ids == idx]
            affected_examples = np.unique(example_ids[affected_attacks])
            contribution = np.bincount(
                example_ids[affected_attacks], hazards[affected_attacks]
            )[affected_examples]
            baseline = (
                np.bincount(example_ids, hazards)[affected_examples]
                - contribution
                + background
            )
            scores = _log_likelihood(
                baseline + _WEIGHT_GRID[:, None] * contribution / weights[idx],
                is_toxic[affected_examples],
            )
            best_weight = _WEIGHT_GRID[(scores + _log_prior(priors[idx])).argmax()]
            hazards[affected_attacks] *= best_weight / weights[idx]
            weights[idx] = best_weight
        background = _WEIGHT_GRID[
            _log_likelihood(
                np.bincount(example_ids, hazards, len(is_toxic))
                + _WEIGHT_GRID[:, None],
                is_toxic,
            ).argmax()
        ]
    return ToxicityModel(
        {stem: float(weights[idx]) for idx, stem in enumerate(model.insults)},
        {name: float(weights[idx]) for name, idx in factor_to_id.items()},
        float(background),
    )


def _log_likelihood(hazards: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Return the log-likelihood of the labels for each row of per-text hazards."""
    return np.log(-np.expm1(-hazards[..., is_toxic])).sum(axis=-1) - hazards[
        ..., ~is_toxic
    ].sum(axis=-1)


def _log_prior(prior_weight: float) -> np.ndarray:
    return -0.5 * (np.log(_WEIGHT_GRID / prior_weight) / _PRIOR_STDDEV) ** 2
