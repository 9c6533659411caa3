"""Tests for the ORC token store: parity with the tokenizers library, and data skipping on read."""

import json
import os
import shutil
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from offercast.llm import queries, tokenizer_file
from offercast.llm.text import to_list_array
from offercast.llm.token_store import OrcLayout, TokenStore
from offercast.llm.tokenizer_file import TokenizerFile
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import configured, to_sorted_rows

EOS_TOKEN_ID = 2
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def load_reference_encoder(file: TokenizerFile):
    tokenizer = Tokenizer.from_str(file.definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile.load()


@pytest.fixture(scope="module")
def ids_of(tokenizer):
    return load_reference_encoder(tokenizer)


def expected_token_layout(rows, encode) -> list[tuple]:
    """Return ``(doc_id, start, n_tokens, token_ids)`` tuples. ``rows`` must be in storage order."""
    expected, offset = [], 0
    for doc_id, text in rows:
        token_ids = [*encode(text), EOS_TOKEN_ID]
        expected.append((doc_id, offset, len(token_ids), token_ids))
        offset += len(token_ids)
    return expected


def sum_scan_metric(df, metric: str) -> int:
    """Execute the query and sum a metric across its ORC scan nodes."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return sum(
        s.metrics().apply(metric).value() for s in scans if "orc" in s.nodeName()
    )


def test_per_word_encoding_matches_full_text_encoding(tokenizer, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizer_file, "REMEMBERED_BYTES", 2_000)
    monkeypatch.setattr(tokenizer_file, "WORDS_AT_ONCE", 5)
    encode = tokenizer.encoder()
    fragments = st.sampled_from(
        [*" \n\t\xa0\x85 'sat1.,àé漢😀\x00", "  ", "<|endoftext|>"]
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(st.lists(fragments).map("".join) | st.text(), max_size=6))
    def assert_matches_reference(texts):
        encoded = to_list_array(*encode(pa.array(texts, pa.string())))
        assert encoded.to_pylist() == list(map(ids_of, texts))

    assert_matches_reference()


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    file = TokenizerFile.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [*EDGE_CASE_TEXTS[1:], generate_text(50, 0).title()]
    encoded = to_list_array(*file.encoder()(pa.array(texts)))
    assert encoded.to_pylist() == list(map(load_reference_encoder(file), texts))


def test_token_spanning_word_boundary_disables_per_word_encoding(tokenizer, tmp_path):
    definition = json.loads(tokenizer.definition)
    definition["model"]["vocab"]["aĠ"] = 50_257
    definition["model"]["merges"].insert(0, ["a", "Ġ"])
    (tmp_path / "spanning.json").write_text(json.dumps(definition))
    assert not TokenizerFile.load(tmp_path / "spanning.json").is_word_by_word
    assert tokenizer.is_word_by_word


def test_round_trip_matches_sequential_encoding(spark, sample_dir, ids_of):
    rows = to_sorted_rows(
        queries.table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (*row, zlib.crc32(np.array(token_ids, "<u4")))
        for *row, token_ids in expected_token_layout(rows, ids_of)
    ]
    with configured(spark, NO_COALESCE_CONF):
        result_df = queries.token_store_round_trip(spark, sample_dir)
    assert result_df.dtypes == [
        (c, "bigint") for c in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert to_sorted_rows(result_df) == expected


def test_write_preserves_edge_case_long_and_duplicate_rows(
    spark, tokenizer, ids_of, tmp_path
):
    rows = [(-(2**63), "first"), *enumerate(EDGE_CASE_TEXTS), *[(7, "again")] * 3]
    rows += [
        (2**62, generate_text(400_000, 0)),
        (2**63 - 1, "x" * 50_000),
        (None, "last"),
    ]
    doc_ids, texts = zip(*reversed(rows), strict=True)
    documents_df = with_conflicting_columns(
        make_corpus(spark, texts, doc_ids), "start part end fingerprint token_ids"
    )
    with configured(spark, NO_COALESCE_CONF):
        store = TokenStore.write(documents_df, str(tmp_path), tokenizer, EOS_TOKEN_ID)
    assert store.read().orderBy("start").collect() == expected_token_layout(
        rows, ids_of
    )
    assert store.damaged_files().isEmpty()


def test_texts_sharing_an_id_are_stored_in_deterministic_order(
    spark, tokenizer, tmp_path
):
    texts = [generate_text(seed + 1, seed) for seed in range(8)]
    stores = [
        TokenStore.write(
            make_corpus(spark, input_texts, [5] * 8),
            f"{tmp_path}/{i}",
            tokenizer,
            EOS_TOKEN_ID,
        )
        for i, input_texts in enumerate([texts, texts[::-1]])
    ]
    assert to_sorted_rows(stores[0].read()) == to_sorted_rows(stores[1].read())


def test_heavily_duplicated_row_is_distributed_across_files(spark, tokenizer, tmp_path):
    documents_df = spark.range(1_200, numPartitions=12).selectExpr(
        "7L AS doc_id", "'again' AS text"
    )
    with configured(spark, NO_COALESCE_CONF):
        store = TokenStore.write(documents_df, str(tmp_path), tokenizer, EOS_TOKEN_ID)
    assert store.manifest().count() == 4
    assert to_sorted_rows(store.read().select("start")) == [
        (start,) for start in range(0, 2_400, 2)
    ]


def test_file_count_scales_with_input_size(spark):
    parallelism = spark.sparkContext.defaultParallelism
    layout = OrcLayout(input_bytes_per_file=8_000)
    with configured(spark, {"spark.sql.shuffle.partitions": str(5 * parallelism)}):
        file_counts = [
            layout.files_for(spark.range(num_rows * parallelism))
            for num_rows in (0, 1_000, 2_500, 10**9)
        ]
    assert file_counts == [parallelism, parallelism, 3 * parallelism, 5 * parallelism]


def test_empty_input_creates_empty_store_and_overwrite_is_rejected(
    spark, tokenizer, tmp_path
):
    store = TokenStore.write(
        make_corpus(spark, []), str(tmp_path), tokenizer, EOS_TOKEN_ID
    )
    assert (
        store.read().count()
        == store.documents([1]).count()
        == store.window(0, 9).count()
        == 0
    )
    assert store.damaged_files().isEmpty()
    with pytest.raises(Exception, match="already exists"):
        TokenStore.write(
            make_corpus(spark, ["new"]), str(tmp_path), tokenizer, EOS_TOKEN_ID
        )


@pytest.fixture(scope="module")
def store(spark, tokenizer, tmp_path_factory):
    """Write a store of 40,000 documents with even IDs as four multi-stripe ORC files."""
    documents_df = spark.range(40_000).selectExpr(
        "2 * id AS doc_id", "md5(string(id)) AS text"
    )
    output_dir = str(tmp_path_factory.mktemp("tokens"))
    layout = OrcLayout(stripe_bytes=150_000)
    with configured(spark, NO_COALESCE_CONF):
        return TokenStore.write(
            documents_df, output_dir, tokenizer, EOS_TOKEN_ID, layout
        )


def test_stripes_have_run_length_encoding_row_indexes_and_bloom_filters(spark, store):
    path = f"{store.folder}/ids/{store.manifest().first().file}"
    org_apache = spark._jvm.org.apache
    options = org_apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = org_apache.orc.OrcFile.createReader(
        org_apache.hadoop.fs.Path(path), options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes().get(0))
    streams = {(s.getColumn(), s.getKind().name()) for s in footer.getStreamsList()}
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert {c.getKind().name() for c in list(footer.getColumnsList())[1:]} == {
        "DIRECT_V2"
    }
    assert pyarrow.orc.ORCFile(path).nstripes > 1


def test_file_stripes_are_split_across_read_partitions(spark, store):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        partition_counts = store.read().groupBy(spark_partition_id()).count().collect()
    assert len(partition_counts) > store.manifest().count() == 4
    assert sum(row["count"] for row in partition_counts) == 40_000


def test_point_lookup_scans_one_row_group_of_one_file(store):
    result_df = store.documents([30_000])
    assert 0 < sum_scan_metric(result_df, "numOutputRows") <= 1_000
    assert sum(path.endswith(".orc") for path in result_df.inputFiles()) == 1
    assert result_df.collect() == store.read().where("doc_id + 0 = 30000").collect()


def test_bloom_filters_skip_missing_id_within_min_max_range(store):
    assert sum_scan_metric(store.documents([30_001]), "numOutputRows") == 0
    assert store.documents([]).count() == store.documents([-1]).count() == 0


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 1), (100_000, 100_500), (90_000, 700_000)]
)
def test_window_returns_overlapping_documents_with_bounded_scan_overhead(
    store, start, stop
):
    expected = to_sorted_rows(
        store.read().where(f"start < {stop} AND start + n_tokens > {start}")
    )
    assert to_sorted_rows(store.window(start, stop)) == expected
    assert (
        sum_scan_metric(store.window(start, stop), "numOutputRows")
        <= len(expected) + 2_000
    )


def test_integrity_check_reports_missing_altered_and_unlisted_files(
    spark, store, tmp_path
):
    # Simulate corruption: omit one file, truncate another, change a token ID, add an unlisted file.
    missing, truncated, altered, intact = (
        file for (file,) in to_sorted_rows(store.manifest().select("file"))
    )
    shutil.copytree(
        store.folder, tmp_path / "copy", ignore=shutil.ignore_patterns("*.crc", missing)
    )
    data_dir = tmp_path / "copy" / "ids"
    (data_dir / truncated).write_bytes((data_dir / truncated).read_bytes()[:-100])
    shutil.copy(data_dir / intact, data_dir / "stray.orc")
    table = pyarrow.orc.read_table(data_dir / altered)
    rows = table.to_pylist()
    rows[5_000]["token_ids"][3] ^= 1
    pyarrow.orc.write_table(
        pa.Table.from_pylist(rows, table.schema), data_dir / altered
    )

    assert store.damaged_files().isEmpty()
    assert dict(TokenStore(spark, f"{tmp_path}/copy").damaged_files().collect()) == {
        missing: "missing",
        truncated: "missing",
        altered: "altered",
        "stray.orc": "unlisted",
    }
