import random
from itertools import combinations

import pytest

from hopweave.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from hopweave.llm.queries import document_near_duplicates
from tests.helpers import sorted_null_safe, most_rows_made, rows, values
from tests.llm.texts import extra_columns_preserved, generate_text, with_extra_columns


def shingles(text: str, width: int) -> frozenset:
    words = text.encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force(
    docs: list[tuple[int, str]], width: int, percent: int
) -> list[tuple[int, int, int]]:
    shingle_sets = {key: shingles(text, width) for key, text in docs}
    groups = {key: {key} for key in shingle_sets}
    for left_id, a in shingle_sets.items():
        for right_id, b in shingle_sets.items():
            if (
                a
                and right_id not in groups[left_id]
                and percent * len(b) <= 100 * len(a) <= 100 * len(b)
            ):
                if (100 + percent) * len(a & b) >= percent * (len(a) + len(b)):
                    merged = groups[left_id] | groups[right_id]
                    groups |= dict.fromkeys(merged, merged)
    return sorted_null_safe(
        (key, len(shingle_sets[key]), min(groups[key])) for key in shingle_sets
    )


def make_near_duplicates(seed: int) -> list[str]:
    """Generate edit chains, dense clusters and texts with shared passages, many right at the similarity threshold."""
    rng, corpus = random.Random(seed), []
    for group_id, n_variants in enumerate([150, 60, *[6] * 40]):
        variants = [
            generate_text(
                rng.choice([3, 12, 25, 60, 140]) if group_id > 1 else 70, group_id
            ).split()
        ]
        for _ in range(n_variants):
            words = list(variants[0] if rng.random() < 0.6 else rng.choice(variants))
            for _ in range(rng.randint(1, 3)):
                start = rng.choice([0, len(words), rng.randint(0, len(words))])
                words[start : start + rng.randint(0, 2)] = rng.choices(
                    ["the", "THE", "of", "a"], k=rng.randint(0, 2)
                )
            variants.append(words)
        corpus += map(" ".join, variants[group_id % 2 :])
    return corpus + [
        f"{generate_text(40, 999)} {generate_text(rng.randint(1, 9), 1_000 + i)}"
        for i in range(60)
    ]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 95)])
def test_groups_match_brute_force(texts, width, percent):
    corpus = make_near_duplicates(width)
    groups = near_duplicate_groups(texts(*corpus), width, percent)
    assert rows(groups, "doc_id", "n_shingles", "component_id") == brute_force(
        list(enumerate(corpus)), width, percent
    )


def test_join_finds_all_similar_pairs_of_distinct_shingle_sets(texts):
    corpus = make_near_duplicates(7)
    canonical_ids = {}
    membership = [
        (key, canonical_ids.setdefault(shingles(text, 2) or key, key))
        for key, text in enumerate(corpus)
    ]
    shingle_sets = [
        (key, shingle_set)
        for shingle_set, key in canonical_ids.items()
        if shingle_set != key
    ]
    overlaps = [
        (a, b, len(left & right), len(left | right))
        for (a, left), (b, right) in combinations(shingle_sets, 2)
    ]
    expected = [
        (a, b, common / union)
        for a, b, common, union in overlaps
        if 100 * common >= 85 * union
    ]
    result = jaccard_join(texts(*corpus), width=2, percent=85)
    assert rows(result.pairs) == sorted_null_safe(expected) and len(expected) > 1_000
    assert rows(result.membership) == sorted_null_safe(membership)


def test_avoids_quadratic_join_for_large_groups_and_docs_just_below_threshold(
    spark, texts
):
    size = 3_000
    template = " ".join(f"w{i}" for i in range(30))
    near_duplicates = [f"{template} own{i}" for i in range(size)]
    below_threshold = [
        f"{template} " + " ".join(f"{i}-{j}" for j in range(7)) for i in range(size)
    ]
    with most_rows_made(spark) as get_max_output_rows:
        actual = values(
            near_duplicate_groups(texts(*near_duplicates, *below_threshold), width=1),
            "component_id",
        )
    assert actual == sorted_null_safe([0] * size + list(range(size, 2 * size)))
    assert get_max_output_rows() < 200 * size


def test_query_matches_brute_force(spark, data_root, documents):
    groups = document_near_duplicates(spark, str(data_root / "sf0.01"))
    assert rows(groups, "doc_id", "n_shingles", "component_id") == brute_force(
        rows(documents, "doc_id", "text"), 3, 90
    )


def test_handles_edge_case_rows_and_column_name_collisions(odd_documents):
    duplicates = odd_documents.where("doc_id = 6 OR doc_id IS NULL").withColumn(
        "doc_id", odd_documents.n_chars
    )
    docs = with_extra_columns(
        odd_documents.unionByName(duplicates), "id", "_document", "component_id"
    )
    deduped = drop_near_duplicates(docs)
    null_key_duplicate_id = min(values(duplicates, "doc_id"))
    assert sorted(values(deduped, "doc_id")) == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        8,
        null_key_duplicate_id,
    ]
    assert deduped.columns == docs.columns and extra_columns_preserved(
        deduped, "id", "_document", "component_id"
    )


def test_empty_input_returns_no_groups(no_documents):
    assert near_duplicate_groups(no_documents).collect() == []
