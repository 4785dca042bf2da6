import pytest

import corpus_pipeline
from hopweave.llm.pieces import decode_pieces, load_vocabulary
from hopweave.plans.staging import stage
from tests.helpers import rows, values
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    extra_columns_preserved,
    edge_case_rows,
    generate_text,
    with_extra_columns,
)


def test_stages_transform_edge_case_rows_with_column_collisions(spark, frame):
    # The email address is synthetic test data.
    pii_text = f"{generate_text(70, 20)} jo@example.org"
    extra_rows = [
        (20, pii_text, "aa", "books", len(pii_text)),
        (21, generate_text(80, 1) + " ka", "aa", "web", None),
    ]
    extra_columns = "score", "epoch", "block_order", "spans", "component_id", "_length"
    docs = with_extra_columns(
        frame(DOCUMENTS_SCHEMA, edge_case_rows() + extra_rows), *extra_columns
    )
    outputs = {}
    columns = docs.columns
    for name, transform in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = outputs[name] = stage(transform(spark, docs, ""))
        assert extra_columns_preserved(docs, *extra_columns)
    assert values(outputs["language_id"], "doc_id") == [
        1,
        2,
        20,
        21,
        6,
        7,
        7,
        8,
        8,
        None,
    ]
    assert values(outputs["near_duplicates"], "doc_id") == [1, 2, 20, 6, 7, 8, 8, None]
    redacted_text = f"{generate_text(70, 20)} [EMAIL]"
    changed_df = outputs["personal_data"].exceptAll(outputs["near_duplicates"])
    assert rows(changed_df, "text", "n_chars") == [(redacted_text, len(redacted_text))]
    assert values(outputs["source_mixing"], "doc_id").count(1) == 2
    pieces_by_epoch = dict(
        rows(
            docs.where("doc_id = 1 AND sample_no = 1"),
            "training_order.epoch",
            "piece_ids",
        )
    )
    assert pieces_by_epoch.keys() == {0, 1} and pieces_by_epoch[0] != pieces_by_epoch[1]
    assert set(values(decode_pieces(docs, load_vocabulary()), "text")) == set(
        values(outputs["source_mixing"], "text")
    )


@pytest.mark.parametrize("wanted", ["doc_id < 150", "false"])
def test_pipeline_runs_end_to_end(spark, documents, tmp_path, wanted):
    documents.where(wanted).write.parquet(str(tmp_path / "documents.parquet"))
    encoded_rows = rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "round_trip"
    )
    assert all(round_trip for _, round_trip in encoded_rows)
    assert len(set(encoded_rows)) >= 0.7 * documents.where(wanted).count()
