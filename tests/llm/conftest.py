import pytest
import tiktoken

from offercast.llm import bpe, frames
from offercast.operators import small_tables


@pytest.fixture(scope="session")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.load()


@pytest.fixture(scope="session")
def true_ids(vocabulary):
    """Return a function that computes a text's reference token IDs with tiktoken."""
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture
def nothing_is_small(monkeypatch, as_if_large):
    """Force the large-data code paths: disable broadcast joins and salt hot keys."""
    monkeypatch.setattr(small_tables, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 10)
