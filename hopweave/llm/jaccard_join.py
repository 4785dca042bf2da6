"""Exact partition-based Jaccard self-join on word shingles (Deng, Li, Wen and Feng, 2015), with connected components.

1. Deduplicate identical shingle sets. A count filter prunes sets that share too few segments with any other set.
2. If only groups are needed, verify each remaining set against one likely match, which connects most of each
   near-duplicate group. If all pairs are needed, each set starts as a singleton component.
3. Build an inverted index of segments and their one-deletion neighbours. A set that may differ from a match by `slack`
   shingles allocates `slack` + 1 probes to its segments at minimum cost. One probe finds sets with an identical
   segment, and a second also finds those whose segment differs by one shingle, so every match is found by some probe.
4. Each probe skips whole classes of its posting list that fail the size filter, have too many shingles unique to their
   component, or are in the list's largest component along with the probing set. A bitmap filter prunes the remaining
   postings, and the rest are verified against their words. All bounds are exact, so there are no false negatives.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    explode_outer,
    expr,
    inline,
    inline_outer,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    struct,
    xxhash64,
)

from hopweave.graph.components import connected_components
from hopweave.llm.batches import limit_arrow_batch_bytes
from hopweave.llm.columns import unused_column_name, with_struct_fields
from hopweave.llm.shingles import ShingleConfig
from hopweave.operators.dedup import union_all
from hopweave.operators.joins import skew_join, tiled_join
from hopweave.plans.staging import stage_and_release, staged_briefly

# Columns that identify a posting list in the inverted index.
_POSTING_LIST_KEYS = ["key", "whole"]
# Number of 64-bit words per bitmap. Larger bitmaps prune more pairs before verification but never change the result.
_BITMAP_WORDS = 8


class JaccardJoinResult(NamedTuple):
    """Matching `pairs` (`key_a` <= `key_b`, `jaccard`) and each input row's `membership` (key, `representative`)."""

    pairs: DataFrame
    membership: DataFrame


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    key: str = "doc_id",
    text: str = "text",
) -> JaccardJoinResult:
    """Find all matching pairs of distinct shingle sets, using the same criteria as `near_duplicate_groups`.

    Documents with identical sets are represented by their smallest key, so exact duplicates aren't expanded into pairs.
    The pair count is still quadratic in the size of a near-duplicate group; to deduplicate, use the groups instead.
    """
    config = ShingleConfig(width, percent)
    with limit_arrow_batch_bytes(docs):
        rows, sets = _deduplicate_shingle_sets(docs, config, key, text)
        singletons = sets.selectExpr("id", "size", "segments", "id AS component")
        pairs = _find_cross_component_links(
            singletons, _build_inverted_index(sets, config), sets, config
        )
    representatives = stage_and_release(
        rows.groupBy("id").agg(F.min("document.key").alias("representative"))
    )
    for endpoint in ("src", "dst"):
        pairs = skew_join(
            pairs, representatives.toDF(endpoint, f"{endpoint}_key"), endpoint
        )
    return JaccardJoinResult(
        pairs.selectExpr(
            "least(src_key, dst_key) AS key_a",
            "greatest(src_key, dst_key) AS key_b",
            "jaccard",
        ),
        skew_join(rows, representatives, "id").select(
            col("document.key").alias(key), "representative"
        ),
    )


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's `key` and `n_shingles`, with the `component_id` and `component_size` of its group.

    Each document is represented by its set of `width`-word shingles, split on whitespace and ignoring ASCII case. A
    shorter document has a single shingle of all its words. Two documents match if 100 * intersection >= `percent` *
    union. A group is a connected component of matches, identified by its smallest key. Null and blank texts have an
    empty set and never match. Rows with duplicate or null keys are treated as ordinary documents; `component_id` is
    null only if every key in the group is null. Text length is unlimited, and empty input returns an empty DataFrame.
    """
    with limit_arrow_batch_bytes(docs):
        members = _assign_duplicate_groups(
            docs, ShingleConfig(width, percent), key, text
        )
    return members.select(
        col("document.key").alias(key),
        col("size").alias("n_shingles"),
        col("first.key").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key, unchanged, from each group found by `near_duplicate_groups`.

    Ties are broken by text hash. Rows with the same key and text are deduplicated to a single row.
    """
    doc_col = unused_column_name(docs, "document")
    with limit_arrow_batch_bytes(docs):
        members = _assign_duplicate_groups(
            docs, ShingleConfig(width, percent), key, text
        )
    doc_counts = members.groupBy(
        col("document").alias(doc_col), expr("document = first AS stays")
    ).count()
    duplicates = stage_and_release(doc_counts.where("NOT stays OR count > 1"))
    keyed = docs.withColumn(doc_col, _document(key, text))
    repeated_rows = skew_join(
        keyed,
        stage_and_release(duplicates.where("stays").select(doc_col)),
        doc_col,
        "left_semi",
    )
    unique_rows = skew_join(keyed, duplicates.select(doc_col), doc_col, "left_anti")
    return union_all([unique_rows, repeated_rows.dropDuplicates([doc_col])]).drop(
        doc_col
    )


def _document(key: str, text: str) -> Column:
    """Build a struct that identifies a row by key and text hash, and sorts by key with nulls last."""
    return struct(
        isnull(key).alias("keyless"),
        col(key).alias("key"),
        xxhash64(text).alias("text_hash"),
    )


def _assign_duplicate_groups(
    docs: DataFrame, config: ShingleConfig, key: str, text: str
) -> DataFrame:
    """Return each row's `document` and `size`, with the `first` document and `component_size` of its group."""
    rows, sets = _deduplicate_shingle_sets(docs, config, key, text)
    index = _build_inverted_index(sets, config)
    seed_links = _verify_pairs(_find_likely_pairs(index.where("whole")), sets, config)
    seed_components = stage_and_release(
        connected_components(sets.select("id", "size", "segments"), seed_links)
    )
    known_links = seed_components.selectExpr("id AS src", "component AS dst")
    links = union_all(
        [known_links, _find_cross_component_links(seed_components, index, sets, config)]
    )

    members = skew_join(
        rows, connected_components(seed_components.select("id"), links), "id", "left"
    )
    members = stage_and_release(
        members.selectExpr("document", "size", "nvl(component, id) AS component")
    )
    groups = members.groupBy("component").agg(
        F.min("document").alias("first"), count("*").alias("component_size")
    )
    return skew_join(members, groups, "component")


def _deduplicate_shingle_sets(
    docs: DataFrame, config: ShingleConfig, key: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `document`, `size` and set `id`, and the distinct candidate sets with `text` and `bands`."""
    texts = docs.select(_document(key, text).alias("document"), col(text).alias("text"))
    sketched = with_struct_fields(texts, config.sketch("text")).drop("text")
    with staged_briefly(
        sketched.withColumn("id", monotonically_increasing_id())
    ) as sketches:
        set_ids = (
            sketches.where("size > 0")
            .groupBy("digest")
            .agg(F.min("id").alias("set_id"))
        )
        assignments = stage_and_release(
            skew_join(sketches, set_ids, "digest", "left").drop("digest", "divisions")
        )
        rows = assignments.selectExpr(
            "document", "size", "id = set_id AS stands_for_set", "nvl(set_id, id) AS id"
        )
        duplicates = assignments.where("id != set_id")
        distinct = sketches.join(
            stage_and_release(duplicates.select("id")), "id", "left_anti"
        )
        candidates = (
            rows.where("stands_for_set")
            .join(_find_candidate_bands(distinct), "id")
            .drop("stands_for_set")
        )
        candidates = stage_and_release(candidates).hint("shuffle_hash")
    return rows, stage_and_release(
        skew_join(texts, candidates, "document").drop("document").dropDuplicates(["id"])
    )


def _find_candidate_bands(sketches: DataFrame) -> DataFrame:
    """For each set `id`, find the `bands` in which it shares enough segments with other sets to possibly match.

    `segments` is the set's segment count in its own band.
    """
    divisions = sketches.select("id", inline("divisions")).withColumn(
        "division", expr("2 * id + int(own)")
    )
    segments = divisions.select("division", explode("keys").alias("key"))
    # For a segment that occurs once, min(division) is its only division, so counting these needs no join on `key`.
    key_counts = segments.groupBy("key").agg(
        count("*").alias("holders"), F.min("division").alias("division")
    )
    unshared_counts = stage_and_release(
        key_counts.where("holders = 1").groupBy("division").count()
    )
    division_stats = divisions.withColumn("keys", size("keys")).join(
        unshared_counts, "division", "left"
    )
    candidates = division_stats.where("keys - nvl(count, 0) >= needed")
    return candidates.groupBy("id").agg(
        collect_list(struct("band", "own")).alias("bands"),
        expr("max(keys) FILTER (WHERE own) AS segments"),
    )


def _build_inverted_index(sets: DataFrame, config: ShingleConfig) -> DataFrame:
    """Index every `segment` of each set (`id`) by `key`.

    `whole` distinguishes full segments from one-deletion neighbours, and `own` marks postings in the set's own band.
    """
    divisions = sets.select("id", "text", inline("bands"))
    keys = posexplode_outer(config.segment_keys("text", "band")).alias("segment", "key")
    segments = stage_and_release(divisions.select("id", "own", keys))
    deletions = divisions.select(
        "id", "own", inline_outer(config.deletion_keys("text", "band"))
    )
    # A one-deletion neighbour is only needed if it equals a full segment of some set.
    whole_keys = segments.select("key").distinct().hint("shuffle_hash")
    deletions = stage_and_release(skew_join(deletions, whole_keys, "key", "left_semi"))
    return union_all(
        [
            segments.withColumn("whole", lit(True)),
            deletions.withColumn("whole", lit(False)),
        ]
    )


def _find_cross_component_links(
    components: DataFrame, index: DataFrame, sets: DataFrame, config: ShingleConfig
) -> DataFrame:
    """Find all matching pairs of sets in different `components` (`id`, `size`, `segments`, `component`)."""
    texts = sets.select("id", "text").join(components, "id")
    return _verify_pairs(
        _generate_candidate_pairs(
            _find_cross_component_postings(index, components), texts, config
        ),
        sets,
        config,
    )


def _find_cross_component_postings(
    index: DataFrame, components: DataFrame
) -> DataFrame:
    """Return postings whose key occurs in multiple components, with per-key statistics in `wholes` and `deletions`."""

    def aggregate_postings(condition: str, name: str) -> Column:
        length = f"count_if({condition}) AS length"
        component = f"if({condition}, component, NULL)"
        return expr(
            f"struct({length}, min({component}) AS least, max({component}) AS greatest) AS {name}"
        )

    all_postings = index.join(components, "id")
    keys = (
        all_postings.groupBy("key")
        .agg(expr("min(component) != max(component) AS contested"))
        .where("contested")
    )
    keys = stage_and_release(keys.select("key")).hint("shuffle_hash")
    postings = stage_and_release(
        skew_join(index, keys, "key", "left_semi").join(components, "id")
    )
    key_stats = postings.groupBy("key").agg(
        aggregate_postings("whole", "wholes"),
        aggregate_postings("NOT whole", "deletions"),
    )
    return stage_and_release(skew_join(postings, key_stats, "key"))


def _find_likely_pairs(segments: DataFrame) -> DataFrame:
    """Pair each set, per band, with the set that ranks first in the most of its segments' posting lists.

    Sets are ranked by total segment frequency, which favours the least edited member of a near-duplicate group.
    """
    key_counts = segments.groupBy("key").count().where("count > 1")
    shared = skew_join(segments, key_counts, "key")
    support = F.sum(col("count") * col("own").cast("int")).over(
        Window.partitionBy("id")
    )
    shared = stage_and_release(
        shared.select("id", "own", "key", support.alias("support"))
    )
    top_sets = shared.groupBy("key").agg(
        F.max(struct("support", "id"))["id"].alias("dst")
    )
    votes = (
        skew_join(shared, top_sets, "key")
        .where("id != dst")
        .groupBy("id", "own", "dst")
        .count()
    )
    best_matches = votes.groupBy("id", "own").agg(
        F.max(struct("count", "dst"))["dst"].alias("dst")
    )
    return best_matches.selectExpr("id AS src", "dst").distinct()


def _allocate_probes(postings: DataFrame, config: ShingleConfig) -> DataFrame:
    """Select the posting lists (`key`, `whole`) that each set must probe.

    A segment's first probe finds sets with the same full segment. Its second finds sets that have it as a one-deletion
    neighbour, and sets whose full segment is one of its own neighbours. A list's cost is its length, or zero if it
    contains no other component. Each set uses all its zero-cost probes, then adds the cheapest up to `slack` + 1.
    """
    probe_expr = "inline(if(whole, array((1, true), (2, false)), array((2, true)))) AS (probe, wanted)"
    options = (
        postings.where("own")
        .selectExpr("*", probe_expr)
        .withColumn("list", expr("if(wanted, wholes, deletions)"))
    )
    cost = expr(
        "if(list.least != component OR list.greatest != component, list.length, 0)"
    )
    probe_costs = options.withColumns(
        {"whole": col("wanted"), "cost": cost}
    ).repartition("id")
    # Use the cumulative cost so that a segment's second probe is never selected before its first.
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy("id", "segment").orderBy("probe")
    )
    by_cost_desc = Window.partitionBy("id").orderBy(
        desc("total"), desc("probe"), "segment"
    )
    ranked = (
        probe_costs.withColumn("total", cumulative_cost)
        .where("total > 0")
        .withColumn("rank", dense_rank().over(by_cost_desc))
    )
    slack = f"size * {100 - config.percent} div {config.percent}"
    return ranked.where(f"cost > 0 AND rank > 2 * segments - ({slack} + 1)").select(
        "id", *_POSTING_LIST_KEYS
    )


def _generate_candidate_pairs(
    index: DataFrame, sets: DataFrame, config: ShingleConfig
) -> DataFrame:
    """Return cross-component pairs that are found by the smaller set's probes and pass the size and bitmap filters.

    Postings are grouped into classes by set size, private shingle count and membership of the list's largest (`main`)
    component. Even a long list has few classes, so probes are joined to the classes first and then only to members of
    those that pass. Any other component makes fewer comparisons internally than it does with the main component.
    """
    probes = stage_and_release(_allocate_probes(index, config))
    postings = skew_join(
        index,
        probes.select(*_POSTING_LIST_KEYS).distinct(),
        _POSTING_LIST_KEYS,
        "left_semi",
    )
    postings = stage_and_release(postings.select("id", *_POSTING_LIST_KEYS))
    bitmaps = _build_bitmap_filters(
        sets.join(union_all([probes, postings]).select("id").distinct(), "id"), config
    )

    def build_distance_filter(distance_expr: str) -> str:
        return f"{100 + config.percent} * ({distance_expr}) <= {100 - config.percent} * (size + class.size)"

    postings = postings.join(bitmaps, "id")
    sizes = postings.groupBy(*_POSTING_LIST_KEYS, "component").count()
    main_components = sizes.groupBy(*_POSTING_LIST_KEYS).agg(
        F.max(struct("count", "component"))["component"].alias("main")
    )
    members = skew_join(postings, main_components, _POSTING_LIST_KEYS).selectExpr(
        *_POSTING_LIST_KEYS,
        "struct(size, private, if(component = main, main, -1) AS main) AS class",
        "struct(id, component, bitmap) AS partner",
    )
    members = stage_and_release(members)
    probe_sets = stage_and_release(probes.join(bitmaps, "id"))
    class_matches = tiled_join(
        probe_sets,
        members.drop("partner").distinct(),
        _POSTING_LIST_KEYS,
        measure_now=True,
    ).where(
        "component != class.main AND size <= class.size AND "
        + build_distance_filter(
            "size + class.size - 2 * least(size - private, class.size - class.private)"
        )
    )
    hamming_distance = " + ".join(
        f"bit_count(bitmap[{word}] ^ partner.bitmap[{word}])"
        for word in range(_BITMAP_WORDS)
    )
    candidates = tiled_join(
        stage_and_release(class_matches),
        members,
        [*_POSTING_LIST_KEYS, "class"],
        measure_now=True,
    ).where(
        "component != partner.component AND (size < class.size OR component < partner.component) AND "
        + build_distance_filter(f"private + class.private + {hamming_distance}")
    )
    return candidates.selectExpr("id AS src", "partner.id AS dst").distinct()


def _build_bitmap_filters(sets: DataFrame, config: ShingleConfig) -> DataFrame:
    """For each set that can still match, count the shingles `private` to its component and hash the rest to a `bitmap`.

    Each shingle toggles one bit (Sandes, Teodoro and Melo, 2020). For sets in different components, the sum of their
    private counts and the Hamming distance between their bitmaps is a lower bound on their symmetric difference.
    """
    columns = ["id", "size", "component"]
    shingles = stage_and_release(
        sets.select(*columns, explode_outer(config.shingles("text")).alias("shingle"))
    )
    shared = (
        shingles.groupBy("shingle")
        .agg(expr("min(component) != max(component) AS shared"))
        .where("shared")
    )
    word_exprs = [
        f"bit_xor(if(pmod(shiftright(shingle, 6), {_BITMAP_WORDS}) = {word}, shiftleft(1L, int(shingle & 63)), 0))"
        for word in range(_BITMAP_WORDS)
    ]
    grouped = skew_join(
        shingles, stage_and_release(shared.select("shingle")), "shingle", "left_semi"
    ).groupBy(*columns)
    bitmaps = grouped.agg(
        expr("size - count(*) AS private"),
        expr(f"array({', '.join(word_exprs)}) AS bitmap"),
    )
    return stage_and_release(
        bitmaps.where(f"100 * (size - private) >= {config.percent} * size")
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, config: ShingleConfig
) -> DataFrame:
    """Return the pairs (`src`, `dst`) that meet the threshold, with their exact `jaccard` similarity."""
    pairs = stage_and_release(pairs)
    for endpoint in ("src", "dst"):
        pairs = skew_join(
            pairs,
            sets.selectExpr(f"id AS {endpoint}", f"text AS {endpoint}_text"),
            endpoint,
        )
    overlaps = with_struct_fields(pairs, config.overlap("src_text", "dst_text"))
    matches = overlaps.where(f"100 * intersection >= {config.percent} * `union`")
    return stage_and_release(
        matches.selectExpr("src", "dst", "intersection / `union` AS jaccard")
    )
