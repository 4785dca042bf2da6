"""Quality filtering by weighted rule votes instead of hard filters. Only built-in Spark functions process the text.

`compute_text_stats` computes a few counts per text. `score_quality` evaluates voting rules on those counts, estimates
each rule's accuracy from their agreement, and assigns every text a probability of being high quality.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hopweave.llm.columns import (
    WORD_PATTERN,
    let,
    unused_column_name,
    with_struct_fields,
)
from hopweave.llm.weak_labels import LabelModel, fit_label_model, vote
from hopweave.plans.staging import stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Rule name -> (positive vote condition, negative vote condition). A rule abstains if neither holds.
RULES = {
    "length": ("n_words >= 100", f"n_words < {MIN_WORDS}"),
    "word_length": (
        "n_words > 0",
        "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    ),
    "symbols": ("n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    "duplicate_lines": ("n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"),
    "repeated_phrases": (
        "n_repeat_words < 0.2 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
    "capitals": ("n_capitals < 0.15 * word_chars", "n_capitals > 0.4 * word_chars"),
    "non_letters": (
        "n_non_letters < 0.1 * word_chars",
        "n_non_letters > 0.2 * word_chars",
    ),
    "letterless_words": (
        "n_letterless_words < 0.1 * n_words",
        "n_letterless_words > 0.2 * n_words",
    ),
    "punctuation_runs": (
        "n_punctuation_runs < 0.01 * n_words",
        "n_punctuation_runs > 0.05 * n_words",
    ),
    "function_words": (
        "n_short_words > 0.1 * n_words",
        "n_short_words < 0.04 * n_words",
    ),
    "finished_lines": (
        "n_finished_lines > 0.5 * n_lines",
        "n_finished_lines < 0.1 * n_lines AND n_lines > 2",
    ),
}

_WINDOW_WORDS = 3
_POSITION_BITS = 30


def compute_text_stats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts used by the rules, as bigints over the whole text. Null is treated as empty: all counts are 0.

    - `n_words`, and `word_chars`, the number of code points in those words
    - `n_symbols` (characters in `#*$%&|<>`), `n_capitals` and `n_non_letters` among those code points
    - `n_lines` containing a word; `n_dup_lines` that repeat an earlier line; `n_finished_lines` that end in terminal
      punctuation
    - `n_repeat_words`, the words in any trigram that occurs more than once
    - `n_letterless_words`; `n_short_words`, of up to three lower-case letters, a proxy for function words in most
      languages; and `n_punctuation_runs`, such as `!!`
    """
    body = coalesce(col(text), lit(""))
    words_col = unused_column_name(docs, "words")
    ngrams_col = unused_column_name(docs, "windows")
    tokenized = docs.withColumn(
        words_col, regexp_extract_all(body, lit(WORD_PATTERN), 0)
    )
    tokenized = tokenized.withColumn(ngrams_col, _hashed_windows(col(words_col)))

    def count_matches(column: Column, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    def build_stats(lines: Column, non_lowercase: Column) -> Column:
        counts = {
            "n_words": size(words_col),
            "word_chars": length(concat_ws("", words_col)),
            "n_symbols": count_matches(non_lowercase, "[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(col(words_col), col(ngrams_col)),
            "n_lines": size(lines),
            "n_finished_lines": count_matches(
                body, r"""[.!?"'”»)。][\x20\x09\x0D]*+(?:\n|\z)"""
            ),
            "n_capitals": count_matches(non_lowercase, r"\p{Lu}"),
            "n_non_letters": count_matches(non_lowercase, r"[^\p{L}\p{M}]"),
            "n_letterless_words": count_matches(
                concat(lit(" "), body), r"\s[^\p{L}\s]++(?!\S)"
            ),
            "n_short_words": count_matches(
                concat(lit(" "), body), r"\s\p{Ll}{1,3}+(?!\S)"
            ),
            "n_punctuation_runs": count_matches(body, r"[!?#*$%&|<>=~]{2,}+"),
        }
        return struct(
            *[value.cast("bigint").alias(name) for name, value in counts.items()]
        )

    non_blank_lines = F.filter(split(body, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Prose is mostly lower-case letters, so stripping them first makes the single-character counts cheap.
    stripped = regexp_replace(body, r"[\p{Ll}\s]+", "")
    stats = let(
        non_blank_lines,
        lambda lines: let(
            stripped, lambda non_lowercase: build_stats(lines, non_lowercase)
        ),
    )
    return with_struct_fields(tokenized, stats).drop(words_col, ngrams_col)


def _hashed_windows(words: Column) -> Column:
    """Pack each n-gram's hash (high bits) and position (low bits) into a bigint; sort so equal hashes are adjacent."""

    def encode_ngram(position: Column) -> Column:
        ngram_hash = xxhash64(
            *[words[position + offset] for offset in range(_WINDOW_WORDS)]
        )
        return shiftleft(ngram_hash, _POSITION_BITS).bitwiseOR(position.cast("bigint"))

    entries = transform(sequence(lit(0), size(words) - _WINDOW_WORDS), encode_ngram)
    return when(size(words) >= _WINDOW_WORDS, sort_array(entries))


def _count_repeated_words(words: Column, hashed_ngrams: Column) -> Column:
    """Count the words in repeated n-grams exactly. Only the few n-grams that share a hash are compared as text."""

    def shares_hash(entry: Column, i: Column) -> Column:
        prev_xor, next_xor = (
            get(hashed_ngrams, i + offset).bitwiseXOR(entry) for offset in (-1, 1)
        )
        return (shiftright(prev_xor, _POSITION_BITS) == 0) | (
            shiftright(next_xor, _POSITION_BITS) == 0
        )

    def decode_ngram(entry: Column) -> Column:
        position = entry.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        phrase = concat_ws(
            " ", *[words[position + offset] for offset in range(_WINDOW_WORDS)]
        )
        return struct(phrase.alias("phrase"), position.alias("position"))

    def find_repeated_positions(candidates: Column) -> Column:
        def is_repeated(ngram: Column, i: Column) -> Column:
            return ngram["phrase"].isin(
                *[get(candidates, i + offset)["phrase"] for offset in (-1, 1)]
            )

        return sort_array(F.filter(candidates, is_repeated)["position"])

    def count_covered_words(positions: Column) -> Column:
        increments = transform(
            positions,
            lambda pos, i: least(pos - get(positions, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    candidates = sort_array(
        transform(F.filter(hashed_ngrams, shares_hash), decode_ngram)
    )
    return coalesce(
        let(let(candidates, find_repeated_positions), count_covered_words), lit(0)
    )


def rule_votes() -> list[Column]:
    """Return one vote expression per rule in `RULES`, over the columns added by `compute_text_stats`."""
    return [
        vote(expr(positive), expr(negative)) for positive, negative in RULES.values()
    ]


def fit_rule_model(text_stats: DataFrame) -> LabelModel:
    """Estimate the accuracy of each rule in `RULES` from its votes on all rows from `compute_text_stats`."""
    pattern_counts = sorted(
        text_stats.select(array(*rule_votes()).alias("votes"))
        .groupBy("votes")
        .count()
        .collect()
    )
    votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(-1, len(RULES))
    return fit_label_model(votes, np.array([count for _, count in pattern_counts]))


def score_quality(
    text_stats: DataFrame, model: LabelModel | None = None, min_probability: float = 0.5
) -> DataFrame:
    """Add `quality_probability`, `objections` (the rules that voted negative), `base_failed` and `kept`.

    A text fails the base filter if it has under 50 words (including null and empty texts) or if over half its words
    are repeats. It is kept if it passes the base filter and its probability is at least `min_probability`. Identical
    texts get identical results. If `model` is omitted, one is fitted on all input rows, including duplicates. That
    stages the input, so drop the text column first unless you need it. Empty input returns an empty DataFrame.
    """
    if model is None:
        text_stats = stage(text_stats)
        model = fit_rule_model(text_stats)
    votes = rule_votes()
    failed_rules = [
        when(rule_vote < 0, name) for name, rule_vote in zip(RULES, votes, strict=True)
    ]
    scored = text_stats.withColumns(
        {
            "base_failed": expr(
                f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
            ),
            "quality_probability": model.posterior(votes),
            "objections": array_compact(array(*failed_rules)),
        }
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality_probability") >= min_probability)
    )
