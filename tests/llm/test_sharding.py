from collections import Counter

from hopweave.llm.queries import document_shards
from hopweave.llm.sharding import assign_shards, build_directory, write_shards
from tests.helpers import rows, values
from tests.llm.texts import extra_columns_preserved, with_extra_columns


def reference_shards(
    records: list[tuple[int, str, int]], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    bucket = [record for record in records if record[1].startswith(prefix)]
    if len(bucket) <= 1 or sum(size for _, _, size in bucket) <= max_bytes:
        return {doc_id: f"s{prefix}" for doc_id, _, _ in bucket}
    return reference_shards(bucket, max_bytes, prefix + "0") | reference_shards(
        bucket, max_bytes, prefix + "1"
    )


def written_shards(docs, shard_bytes: int, output_dir):
    directory = build_directory(docs, shard_bytes)
    return write_shards(assign_shards(docs, directory), directory, str(output_dir))


def test_only_oversized_buckets_are_split(texts):
    docs = texts(*["é" * (600 if i % 97 == 0 else 1 + i % 40) for i in range(600)])
    hashed_rows = rows(
        docs,
        "doc_id",
        "lpad(bin(xxhash64(doc_id, text)), 64, '0')",
        "octet_length(text)",
    )
    sharded_df = assign_shards(docs, build_directory(docs, shard_bytes=1_000))
    assert dict(rows(sharded_df, "doc_id", "shard")) == reference_shards(
        hashed_rows, 1_000
    )
    assert set(values(sharded_df, "length(shard) - shard_depth")) == {1}


def test_task_writes_at_most_two_shards_regardless_of_shuffle_partitions(
    texts, tmp_path
):
    written_shards(texts(*["x" * 10] * 4_000), 1_000, tmp_path / "shards")
    files_per_task = Counter(
        file.name.split("-")[1] for file in tmp_path.glob("shards/*/*.parquet")
    )
    assert files_per_task.total() >= 40 and max(files_per_task.values()) <= 2


def test_query_returns_every_document_with_shard_size(spark, data_root, documents):
    result = document_shards(spark, str(data_root / "sf0.01"))
    doc_sizes = rows(documents, "doc_id", "nvl(octet_length(text), 0)")
    assert rows(result, "doc_id", "n_bytes") == doc_sizes
    assert set(rows(result, "shard", "shard_bytes")) == {
        ("s", sum(size for _, size in doc_sizes))
    }


def test_heavily_duplicated_row_is_split_across_overflow_pages(frame, tmp_path):
    docs = frame(
        "doc_id bigint, text string",
        [(1, "x" * 30)] * 50 + [(doc_id, "y" * 20) for doc_id in range(2, 30)],
    )
    written_df = written_shards(docs, 100, tmp_path / "shards")
    shard_sizes = Counter()
    for shard, size in rows(written_df, "shard", "n_bytes"):
        shard_sizes[shard] += size
    assert max(shard_sizes.values()) <= 100
    assert rows(written_df, "doc_id", "text") == rows(docs)
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(shard_sizes)


def test_handles_edge_case_rows_and_column_collisions(
    odd_documents, no_documents, tmp_path
):
    docs = with_extra_columns(odd_documents, "shard", "_bucket", "hash")
    sharded_df = assign_shards(docs, build_directory(docs, shard_bytes=2_000))
    assert rows(sharded_df, *odd_documents.columns) == rows(odd_documents)
    oversized_df = (
        sharded_df.groupBy("shard").sum("n_bytes").where("`sum(n_bytes)` > 2000")
    )
    assert values(
        sharded_df.join(oversized_df, "shard").where("n_bytes > 0"), "doc_id"
    ) == [6]
    assert extra_columns_preserved(sharded_df, "_bucket", "hash")
    assert written_shards(no_documents, 100, tmp_path / "none").collect() == []
