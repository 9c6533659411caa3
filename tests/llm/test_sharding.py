"""Tests for hash-prefix sharding, using recursive bucket splitting as the reference."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, xxhash64, zeroifnull

from offercast.llm import queries, sharding
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(20_000, 0),
    *(generate_text(seed % 50, seed) for seed in range(500)),
]
LIMIT = 4_000


def split(
    rows: list[tuple[str, int]], prefix: str = "", limit: int = LIMIT
) -> dict[str, tuple]:
    """Split (hash bits, byte size) rows by hash prefix and return row and byte counts per shard."""
    rows = [row for row in rows if row[0].startswith(prefix)]
    total_bytes = sum(size for _, size in rows)
    if total_bytes > limit and len({bits for bits, _ in rows}) > 1:
        return split(rows, prefix + "0", limit) | split(rows, prefix + "1", limit)
    return {f"b{prefix}": (len(rows), total_bytes)} if rows else {}


@pytest.mark.usefixtures("nothing_is_small")
def test_only_oversized_buckets_split(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sharding, "BITS_PER_PASS", 4)
    edge_case_df = make_corpus(spark, ["twice", "twice", "no id"], [7, 7, None])
    documents_df = with_conflicting_columns(
        make_corpus(spark, TEXTS).union(edge_case_df), "shard depth prefix hash bytes"
    )
    size_col = zeroifnull(octet_length("text"))
    hashed_rows = documents_df.select(xxhash64("doc_id", "text"), size_col).collect()
    expected = split(
        [(f"{row_hash % 2**64:064b}", size) for row_hash, size in hashed_rows]
    )

    directory_df = sharding.build_shard_directory(documents_df, LIMIT)
    assert {
        row.shard: (row.shard_rows, row.shard_bytes) for row in directory_df.collect()
    } == expected
    assert to_sorted_rows(directory_df.where("oversized").select("shard_rows")) == [
        (1,)
    ]
    written_df = sharding.write_shards(
        sharding.assign_shards(documents_df, directory_df), f"{tmp_path}/out"
    )
    shard_totals_df = written_df.groupBy("shard").agg(count("*"), F.sum(size_col))
    assert {
        shard: tuple(totals) for shard, *totals in shard_totals_df.collect()
    } == expected
    assert to_sorted_rows(written_df.drop("shard")) == to_sorted_rows(
        documents_df.drop("shard")
    )
    assert len(written_df.inputFiles()) == len(expected)


def test_corpus_growth_only_moves_documents_to_child_shards(spark):
    def get_shard_assignments(texts: list) -> dict[int, str]:
        documents_df = make_corpus(spark, texts)
        assigned_df = sharding.assign_shards(
            documents_df, sharding.build_shard_directory(documents_df, LIMIT)
        )
        return dict(assigned_df.select("doc_id", "shard").collect())

    before = get_shard_assignments(TEXTS[:450])
    after = get_shard_assignments(TEXTS)
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 0 < sum(after[doc_id] != shard for doc_id, shard in before.items()) < 200


def test_shard_documents_returns_each_document_once_with_its_shard(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(queries, "SHARD_BYTES", 10 * LIMIT)
    documents_df = queries.table(spark, small_dir, "documents")
    hashed_df = documents_df.select(
        "doc_id", xxhash64("doc_id", "text"), octet_length("text")
    )
    rows = [
        (doc_id, f"{row_hash % 2**64:064b}", size)
        for doc_id, row_hash, size in to_sorted_rows(hashed_df)
    ]
    shards = split([row[1:] for row in rows], limit=10 * LIMIT)
    expected = [
        (doc_id, shard, size)
        for doc_id, bits, size in rows
        for shard in shards
        if f"b{bits}".startswith(shard)
    ]
    assert (
        len(shards) > 8
        and to_sorted_rows(queries.shard_documents(spark, small_dir)) == expected
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    make_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.shard_documents(spark, str(tmp_path)).count() == 0
