"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from offercast.llm import bpe, queries
from offercast.operators.small_tables import constant_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import physical_plan, to_sorted_rows

EDGE_CASE_CHARS = "aaeeinthrsdl'  \n\n\t\r.,!01éß×÷ɏ\x85\xa0\x1c \u3000漢😀\x00"
DETERMINISTIC_SETTINGS = settings(deadline=None, database=None, derandomize=True)


def encode_texts(encoder: bpe.Encoder, texts: list[str]) -> list[list[int]]:
    token_ids, token_counts = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(token_ids, np.cumsum(token_counts)[:-1])]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@DETERMINISTIC_SETTINGS
@given(texts=st.lists(st.text(EDGE_CASE_CHARS, max_size=40), min_size=1, max_size=20))
def test_encoding_matches_tiktoken_for_arbitrary_text(encoder, true_ids, texts):
    assert encode_texts(encoder, texts) == list(map(true_ids, texts))


def test_encoding_matches_tiktoken_for_very_long_pieces(encoder, true_ids):
    letters = "".join(Random(0).choices("etaoinsh", k=30_000))
    texts = [
        "a" * 20_001,
        " " * 9_999 + "x",
        "ab" * 7_001,
        "0" * 9_999,
        "漢" * 5_000,
        letters,
    ]
    assert encode_texts(encoder, texts) == list(map(true_ids, texts))


def test_split_pattern_matches_tiktoken_for_every_code_point():
    """Use a token for each (last byte, probe) pair, so token IDs reveal the split boundaries."""
    probes = b"a1."
    tokens = [bytes([byte]) for byte in range(256)]
    tokens += [bytes([byte, probe]) for byte in range(256) for probe in probes]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding_kwargs = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    encode = tiktoken.Encoding("probes", **encoding_kwargs).encode_ordinary
    code_points = [*range(0xD800), *range(0xE000, 0x110000)]
    pattern = bpe.compile_split_pattern()
    for probe in probes.decode():
        text = "".join(f"{chr(code_point)}{probe}\n" for code_point in code_points)
        actual = [
            ranks[piece.encode()[-2:]]
            for piece in pattern.findall(text)
            if probe in piece
        ]
        assert np.array_equal(
            actual, [n for n in encode(text) if ord(probe) in tokens[n]]
        )


def test_unicode_letters_newer_than_vocabulary_are_treated_as_non_letters(
    encoder, true_ids
):
    texts = ["\u0558's", "a\U0003d000b 1\U00011de02"]
    assert encode_texts(encoder, texts) == list(map(true_ids, texts))


@pytest.mark.parametrize("seed", range(20))
def test_window_expansion_handles_any_rank_order(seed):
    rng = Random(seed)
    merged = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40)})
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merged, len(merged))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 90))) for _ in range(200)]
    reference = tiktoken.Encoding(
        "", pat_str="[ab]+", mergeable_ranks=ranks, special_tokens={}
    )
    assert encode_texts(
        bpe.Encoder(bpe.Vocabulary(ranks)), texts
    ) == reference.encode_ordinary_batch(texts)


def test_round_trip_preserves_edge_case_rows(spark, vocabulary, true_ids):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", generate_text(400_000, seed=1)]
    doc_ids = [None, *range(5), 7, 7, 8]
    documents = with_conflicting_columns(
        make_corpus(spark, texts, doc_ids), "token_ids decoded"
    )
    result = bpe.decode(bpe.encode(documents, vocabulary), vocabulary)
    assert result.columns == ["doc_id", "text", "token_ids", "decoded"]
    expected = [
        (n, t, true_ids(t), (t or "").encode())
        for n, t in zip(doc_ids, texts, strict=True)
    ]
    assert to_sorted_rows(result) == expected
    assert bpe.encode_and_decode(documents.limit(0), vocabulary).count() == 0


def test_decode_handles_null_and_unknown_token_ids(spark, vocabulary):
    token_id_lists = [None, [], [0, None], [10**6], [-1], [0]]
    df = constant_table(spark, enumerate(token_id_lists), "n int, token_ids array<int>")
    decoded = [row[-1] for row in to_sorted_rows(bpe.decode(df, vocabulary))]
    assert decoded == [b"", b"", None, None, None, vocabulary.spellings()[0]]


def test_query_hashes_every_document_without_shuffle(spark, small_dir, true_ids):
    def compute_digests(text: str) -> tuple:
        token_ids = np.array(true_ids(text), "<u4")
        return (
            len(token_ids),
            sha256(token_ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result = queries.bpe_round_trip(spark, small_dir)
    documents = queries.table(spark, small_dir, "documents").select("doc_id", "text")
    assert to_sorted_rows(result) == [
        (doc_id, *compute_digests(text)) for doc_id, text in to_sorted_rows(documents)
    ]
    assert "Exchange" not in physical_plan(result)
