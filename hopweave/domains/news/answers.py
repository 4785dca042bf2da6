"""Question answering over the facts published by two outlets.

A question that names an entity is answered by traversing one or two relation edges from it, each of which must match
an additional question term: "who founded the firm that bought Bolt?" leads from Bolt to its buyer and then to the
founder. Other questions fall back to the bridge entity (one mentioned by both outlets) whose facts match best.

In both cases, a candidate's support is the total IDF weight of the question terms found in its facts, so rare terms
score higher. Text is used only for matching and is never interpreted as instructions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    log1p,
    lower,
    size,
    sort_array,
    split,
    struct,
)

from hopweave.domains.news.bridges import (
    INJECTION_MARKERS,
    OUTLET_COLUMNS,
    find_bridges_for_pairs,
)
from hopweave.domains.news.corpus import get_latest_extractions, words
from hopweave.functions.text import find_markers
from hopweave.graph.model import orient_edges
from hopweave.operators.dedup import first_per_key, union_all
from hopweave.operators.joins import skew_join, tiled_join
from hopweave.operators.overlap import best_overlaps
from hopweave.operators.ranking import scalar_aggregate
from hopweave.plans.staging import stage, stage_and_release


def answer_questions(questions: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each question's `answer`, `support` score, supporting facts (`evidence`) and article citations.

    `hops` is the number of relation edges traversed. The job abstains if no fact supports any candidate. Ties are
    broken by shortest path, then by name.
    """
    questions = stage(questions)
    extractions = get_latest_extractions(fetches, "outlet").where(
        "label IS NOT NULL AND fact IS NOT NULL"
    )
    source = struct("url", "fact").alias("source")
    fact_words = _extract_terms("fact").alias("fact_words")
    facts = stage(
        extractions.select(
            "outlet", "entity_key", "target_key", source, fact_words
        ).distinct()
    )
    outlet = explode(array_distinct(array(*OUTLET_COLUMNS))).alias("outlet")
    tokenized_questions = questions.select(
        "question_id",
        *OUTLET_COLUMNS,
        outlet,
        words(lower("question")).alias("asked_words"),
    )

    weights = stage(_compute_idf_weights(facts))
    matched_terms = union_all(
        [
            _match_by_relations(tokenized_questions, facts),
            _match_by_description(tokenized_questions, facts, weights, fetches),
        ]
    )
    candidates = (
        skew_join(matched_terms, weights, "word")
        .groupBy("question_id", "answer", "hops", "via")
        .agg(F.sum("weight").alias("support"), collect_set("source").alias("sources"))
    )
    sort_order = [expr("hops = 0"), -col("support"), "hops", "answer", "via"]

    def get_distinct_source_values(field: str) -> Column:
        return coalesce(sort_array(array_distinct(f"sources.{field}")), array())

    return questions.join(
        first_per_key(candidates, ["question_id"], sort_order), "question_id", "left"
    ).select(
        "question_id",
        "answer",
        expr("answer IS NULL AS abstain"),
        expr("nvl(support, 0) AS support"),
        "hops",
        get_distinct_source_values("fact").alias("evidence"),
        get_distinct_source_values("url").alias("citations"),
        find_markers("question", INJECTION_MARKERS).alias("markers"),
    )


def _extract_terms(text_col: str) -> Column:
    return array_distinct(words(lower(text_col)))


def _compute_idf_weights(facts: DataFrame) -> DataFrame:
    """Compute IDF weights as integer thousandths, so sums are order-independent and ties are deterministic."""
    doc_frequencies = (
        facts.select(explode("fact_words").alias("word")).groupBy("word").count()
    )
    weight = F.round(
        1000 * log1p(scalar_aggregate(facts, "count(*)") / col("count"))
    ).cast("bigint")
    return doc_frequencies.select("word", weight.alias("weight"))


def _extract_candidate_names(
    tokenized_questions: DataFrame, edges: DataFrame
) -> DataFrame:
    """Extract question n-grams (`src`) of any length that share their first word and word count with an entity name.

    Names are aggregated to one row per first word to avoid join fan-out when many start with the same word.
    The first hop then joins on the full n-gram.
    """
    names = edges.select(split("src", " ").alias("name"))
    name_lengths = names.groupBy(col("name")[0].alias("word")).agg(
        collect_set(size("name")).alias("lengths")
    )
    questions = tokenized_questions.select(
        "question_id", *OUTLET_COLUMNS, "asked_words"
    ).distinct()
    start_positions = skew_join(
        questions.selectExpr("*", "posexplode(asked_words) AS (place, word)"),
        name_lengths,
        "word",
    )
    ngrams_expr = "explode(transform(lengths, length -> array_join(slice(asked_words, place + 1, length), ' '))) AS src"
    return start_positions.selectExpr(
        "question_id", *OUTLET_COLUMNS, "asked_words AS open_words", ngrams_expr
    ).distinct()


def _match_by_relations(tokenized_questions: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each `word` matched along a path from a named entity, with its `source`; `via` identifies the path."""
    edges = facts.where("target_key != entity_key").withColumnsRenamed(
        {"entity_key": "src", "target_key": "dst"}
    )
    edges = orient_edges(edges, "both").withColumn(
        "fact_words",
        array_except(
            "fact_words", concat(_extract_terms("src"), _extract_terms("dst"))
        ),
    )
    frontier = stage(_extract_candidate_names(tokenized_questions, edges)).withColumns(
        {"via": array("src"), "covers": array()}
    )

    matches_by_hop = []
    for hops in (1, 2):
        frontier_by_outlet = frontier.withColumn(
            "outlet", explode(array_distinct(array(*OUTLET_COLUMNS)))
        )
        extended_paths = tiled_join(
            frontier_by_outlet, edges, ["outlet", "src"], measure_now=True
        )
        frontier = stage(
            extended_paths.where(
                "arrays_overlap(open_words, fact_words) AND NOT array_contains(via, dst)"
            ).selectExpr(
                "question_id",
                *OUTLET_COLUMNS,
                "array_except(open_words, fact_words) AS open_words",
                "dst AS src",
                "array_append(via, dst) AS via",
                "covers || transform(array_intersect(open_words, fact_words), word -> struct(word, source)) AS covers",
            )
        )
        matches_by_hop.append(
            frontier.selectExpr(
                "question_id",
                "src AS answer",
                f"{hops} AS hops",
                "via",
                "inline(covers)",
            )
        )
    return (
        union_all(matches_by_hop)
        .groupBy("question_id", "answer", "hops", "via", "word")
        .agg(F.min("source").alias("source"))
    )


def _match_by_description(
    tokenized_questions: DataFrame,
    facts: DataFrame,
    weights: DataFrame,
    fetches: DataFrame,
) -> DataFrame:
    """Return each `word` matched by the facts about a question's best bridge entity, with its `source`.

    All candidates are scored, but sources are looked up only for the top candidates.
    """
    entity_facts = facts.withColumn(
        "entity_key", explode(array_compact(array("entity_key", "target_key")))
    )
    # Bridges are symmetric, so normalize the order of each outlet pair.
    normalized_questions = tokenized_questions.dropna(
        subset=OUTLET_COLUMNS
    ).withColumns(
        {"outlet_a": least(*OUTLET_COLUMNS), "outlet_b": greatest(*OUTLET_COLUMNS)}
    )
    query_terms = normalized_questions.select(
        "question_id",
        *OUTLET_COLUMNS,
        "outlet",
        explode(array_distinct("asked_words")).alias("word"),
    )
    bridges = stage_and_release(
        find_bridges_for_pairs(normalized_questions, fetches).select(
            *OUTLET_COLUMNS, "entity_key"
        )
    )
    top_candidates = stage_and_release(
        _select_best_bridges(query_terms, entity_facts, weights, bridges)
    )

    candidate_terms = query_terms.join(top_candidates, ["question_id", *OUTLET_COLUMNS])
    join_keys = ["outlet", "entity_key"]
    candidate_facts = skew_join(
        entity_facts,
        stage(candidate_terms.select(*join_keys).distinct()),
        join_keys,
        "left_semi",
    )
    candidate_facts = candidate_facts.withColumn("word", explode("fact_words")).groupBy(
        *join_keys, "word"
    )
    matches = skew_join(
        candidate_terms,
        candidate_facts.agg(F.min("source").alias("source")),
        [*join_keys, "word"],
    )
    grouped_matches = matches.groupBy(
        "question_id", expr("entity_key AS answer"), "word"
    )
    return grouped_matches.agg(F.min("source").alias("source"), lit(0).alias("hops"))


def _select_best_bridges(
    query_terms: DataFrame,
    entity_facts: DataFrame,
    weights: DataFrame,
    bridges: DataFrame,
) -> DataFrame:
    """Select the bridge (`entity_key`) whose facts have the highest weighted term overlap per question and outlet pair.

    A question with multiple outlet pairs accumulates support across them, so all of its bridges are retained.
    """
    weighted_terms = skew_join(query_terms.drop("outlet"), weights, "word").groupBy(
        expr("question_id AS query"), *OUTLET_COLUMNS
    )
    queries = weighted_terms.agg(collect_set(struct("word", "weight")).alias("words"))
    queries = stage(
        queries.selectExpr(
            "query", *OUTLET_COLUMNS, "words.word AS terms", "words.weight AS weights"
        )
    )

    entity_terms = entity_facts.select(
        "outlet", "entity_key", explode("fact_words").alias("word")
    )
    entity_terms = skew_join(
        entity_terms,
        stage(query_terms.select("outlet", "word").distinct()),
        ["outlet", "word"],
        "left_semi",
    )
    descriptions = stage_and_release(
        entity_terms.groupBy("outlet", "entity_key").agg(
            collect_set("word").alias("terms")
        )
    )
    bridges_by_outlet = bridges.withColumn(
        "outlet", explode(array_distinct(array(*OUTLET_COLUMNS)))
    )
    bridge_terms = skew_join(bridges_by_outlet, descriptions, ["outlet", "entity_key"])
    best_matches = best_overlaps(
        queries,
        bridge_terms.selectExpr(*OUTLET_COLUMNS, "entity_key AS candidate", "terms"),
        OUTLET_COLUMNS,
    )

    multi_pair_queries = queries.join(
        queries.groupBy("query").count().where("count > 1"), "query", "left_semi"
    )
    multi_pair_bridges = skew_join(
        stage(multi_pair_queries.select("query", *OUTLET_COLUMNS)),
        bridges,
        OUTLET_COLUMNS,
    )
    top_candidates = multi_pair_bridges.unionByName(
        best_matches.selectExpr(*OUTLET_COLUMNS, "query", "candidate AS entity_key")
    )
    return top_candidates.withColumnRenamed("query", "question_id")
