import random
from collections import defaultdict

from hopweave.operators import overlap
from hopweave.operators.overlap import best_overlaps
from tests.helpers import sorted_null_safe, rows


def test_best_overlaps_across_tiles_match_brute_force(frame, monkeypatch):
    monkeypatch.setattr(overlap, "QUERY_TERMS_PER_TILE", 9)
    monkeypatch.setattr(overlap, "CANDIDATE_TERMS_PER_TILE", 9)
    rng = random.Random(5)

    def sample_terms() -> list[str]:
        return rng.sample("abcdefghijkl", rng.randrange(5))

    queries = [
        (n % 3, n, terms := sample_terms(), [rng.randint(1, 3) for _ in terms])
        for n in range(45)
    ]
    candidates = [
        (rng.choice([0, 1, 7]), rng.choice("zyxwvuéZ𝒜"), sample_terms())
        for _ in range(50)
    ]
    candidates_by_group = defaultdict(lambda: defaultdict(set))
    for group, name, terms in candidates:
        candidates_by_group[group][name].update(terms)
    expected = []
    for group, query, terms, weights in queries:
        term_weights = dict(zip(terms, weights, strict=True))
        scores = {
            name: sum(term_weights.get(term, 0) for term in candidate_terms)
            for name, candidate_terms in sorted(candidates_by_group[group].items())
        }
        if any(scores.values()):
            expected.append(
                (group, query, max(scores, key=scores.get), max(scores.values()))
            )

    result = best_overlaps(
        frame(
            "topic int, query int, terms array<string>, weights array<bigint>", queries
        ),
        frame("topic int, candidate string, terms array<string>", candidates),
        ["topic"],
    )
    assert rows(result, "topic", "query", "candidate", "overlap") == sorted_null_safe(
        expected
    )
