from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from hopweave.llm.mixing import choose_temperature, mix_sources
from hopweave.llm.queries import source_mixture
from tests.helpers import sorted_null_safe, plan, rows, values
from tests.llm.texts import extra_columns_preserved, with_extra_columns

TOKENS = np.array([10, 100, 1_000])
SOURCES = np.array([2, 1, 1])


def test_temperature_meets_target_entropy_or_epoch_limit():
    balanced = choose_temperature(TOKENS, SOURCES, 0.9, max_epochs=1_000)
    weights = np.repeat(TOKENS, SOURCES) ** balanced.exponent / balanced.normaliser
    assert (weights.sum(), -weights @ np.log(weights)) == pytest.approx(
        (1, 0.9 * np.log(4))
    )
    capped = choose_temperature(TOKENS, SOURCES, 0.9, max_epochs=3)
    assert 10**capped.exponent / capped.normaliser * capped.budget == pytest.approx(
        3 * 10
    )
    assert choose_temperature(TOKENS, SOURCES, 0.1, max_epochs=3).exponent == 1
    with pytest.raises(ValueError, match="budget"):
        choose_temperature(TOKENS, SOURCES, 0.9, max_epochs=2, token_budget=10_000)


def test_each_source_fills_quota_from_permuted_blocks(frame, many_tasks):
    records = [(i, "hot" if i % 10 else f"s{i % 30}", 1 + i % 17) for i in range(3_000)]
    docs = frame("doc_id bigint, source string, n bigint", records)
    options = {"max_epochs": 3.5, "block_docs": 16, "tokens": col("n")}
    mixture = mix_sources(docs, **options)
    mixed_rows = mixture.rows.collect()
    assert "Python" not in plan(mixture.rows)
    assert sum(values(mixture.plan, "quota")) == pytest.approx(
        sum(n for _, _, n in records), abs=4
    )
    for source, tokens, quota in rows(mixture.plan, "source", "tokens", "quota"):
        source_rows = [row for row in mixed_rows if row.source == source]
        assert quota - 17 < sum(row.n for row in source_rows) <= quota <= 3.5 * tokens
        assert set(Counter(row.doc_id for row in source_rows).values()) <= {
            quota // tokens,
            quota // tokens + 1,
        }
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)

    def get_blocks(epoch: int) -> list[set]:
        subset = [row for row in mixed_rows if (row.source, row.epoch) == ("s0", epoch)]
        return [
            {r.doc_id for r in subset if r.block_order == i}
            for i in sorted({r.block_order for r in subset})
        ]

    assert get_blocks(0) != get_blocks(1) and sorted(
        map(sorted, get_blocks(0))
    ) == sorted(map(sorted, get_blocks(1)))
    assert all(block in get_blocks(0) for block in get_blocks(3)[:-1])
    assert rows(mix_sources(docs.repartition(5), **options).rows) == rows(mixture.rows)


def test_query_matches_reference_mixer(spark, data_root, documents):
    mixed_df = source_mixture(spark, str(data_root / "sf0.01"))
    sources = {}
    for _, doc_id, source, text in sorted(
        rows(documents, "xxhash64(0, doc_id)", "doc_id", "source", "text")
    ):
        sources.setdefault(source, []).append((doc_id, len(text.encode().split())))
    token_counts = np.array(
        [sum(size for _, size in docs) for docs in sources.values()]
    )

    def weights(exponent: float) -> np.ndarray:
        return token_counts**exponent / (token_counts**exponent).sum()

    def entropy_gap(exponent: float) -> float:
        return np.log(len(token_counts)) + weights(exponent) @ np.log(weights(exponent))

    (exponent,) = set(values(mixed_df, "exponent"))
    assert 0 < exponent < 1 and entropy_gap(exponent) == pytest.approx(
        entropy_gap(1.0) / 4
    )
    # Every source fits in one block, so each epoch selects its documents in hash order.
    expected = []
    for docs, weight in zip(sources.values(), weights(exponent), strict=True):
        budget = round(weight * token_counts.sum())
        expected += [
            (doc_id, epoch)
            for epoch in range(2)
            for doc_id, size in docs
            if (budget := budget - size) >= 0
        ]
    assert rows(mixed_df, "doc_id", "epoch") == sorted_null_safe(expected)
    assert len(dict(expected)) < min(len(expected), documents.count())
    assert dict(rows(mixed_df, "source", "weight")) == pytest.approx(
        dict(zip(sources, weights(exponent), strict=True))
    )


def test_handles_edge_case_rows_and_column_collisions(odd_documents, no_documents):
    docs = with_extra_columns(odd_documents, "epoch", "_plan", "tokens", "origin")
    unchanged_df = mix_sources(docs, target_entropy=0).rows
    assert rows(unchanged_df, *odd_documents.columns, "epoch") == rows(
        odd_documents, "*", "0"
    )
    mixture = mix_sources(docs)
    assert values(mixture.plan, "source") == ["books", "web", None]
    assert Counter(values(mixture.rows.where("source = 'books'"), "doc_id")) == {
        2: 2,
        8: 4,
    }
    assert extra_columns_preserved(mixture.rows, "_plan", "tokens", "origin")
    assert mix_sources(no_documents).rows.collect() == []
