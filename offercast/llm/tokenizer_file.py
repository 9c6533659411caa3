"""Batch-encode texts using a Hugging Face ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from offercast.llm.text import (
    Lexicon,
    counts_to_offsets,
    pack_bytes,
    unpack_bytes,
    find_word_boundaries,
)

BYTE_LEVEL_FILE = "byte_bpe_50k.json"

# Size limit of the per-task word cache, and the maximum number of new words joined into one string.
REMEMBERED_BYTES = 32 * 2**20
WORDS_AT_ONCE = 128
# A space followed by a run of these letters is always one match of the byte-level split pattern.
LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x250)]))
)

# Maps a batch of texts to their concatenated token ids and the token count of each text.
EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TokenizerFile:
    """Tokenizer file contents, serialized with tasks so executors need no access to the file.

    Encoding adds no special tokens and applies no truncation or padding. Special token strings in
    the input are treated as ordinary text.
    """

    definition: str
    is_word_by_word: bool

    @classmethod
    def load(cls, path: str | Path | None = None) -> TokenizerFile:
        """Load a tokenizer file, defaulting to the byte-level BPE file in ``TOKENIZER_DIR``."""
        path = path or Path(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE)
        definition = Path(path).read_text("utf-8")
        return cls(definition, _supports_per_word_encoding(json.loads(definition)))

    def encoder(self) -> EncodeFn:
        """Create a batch encoding function for a single task, using only that task's core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self.is_word_by_word:
            return _WordEncoder(tokenizer)
        return partial(_encode_full_texts, tokenizer)


class _WordEncoder:
    """Encodes each distinct word once, which is several times faster than encoding full texts.

    Plain words (a space followed by Latin letters) also bypass the pre-tokenizer's split pattern.
    It would only split them at spaces, and no token spans those boundaries.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._without_pattern = Tokenizer(tokenizer.model)
        self._without_pattern.pre_tokenizer = _make_byte_pre_tokenizer()
        vocabulary = tokenizer.get_vocab()
        # Byte-level tokens represent each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.entries.nbytes + self._packed_ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        data, text_offsets = unpack_bytes(texts)
        boundaries = find_word_boundaries(data, text_offsets)
        words = pack_bytes(data, boundaries).dictionary_encode()
        cache_indices = self._words.add(words.dictionary)
        new_ids = self._encode_words(self._words.entries[len(self._packed_ids) :])
        self._packed_ids = pa.concat_arrays([self._packed_ids, new_ids])

        id_bytes, offsets = unpack_bytes(
            self._packed_ids.take(cache_indices).take(words.indices)
        )
        ids = id_bytes.view(np.int32)
        return (
            ids,
            np.diff(offsets[np.searchsorted(boundaries, text_offsets)]) // ids.itemsize,
        )

    def _forget(self) -> None:
        self._words, self._packed_ids = Lexicon(), pa.array([], pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, packed as bytes."""
        is_plain = pc.match_substring_regex(
            words.view(pa.string()), f"^ [{LATIN_LETTERS}]+$"
        )
        other_ids = self._encode_joined(
            self._tokenizer, words.filter(pc.invert(is_plain))
        )
        plain_ids = self._encode_joined(self._without_pattern, words.filter(is_plain))
        return pa.concat_arrays([other_ids, plain_ids]).take(
            pc.rank(is_plain).to_numpy() - 1
        )

    def _encode_joined(self, tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
        """Encode words in chunks, concatenating them only where word boundaries are preserved."""
        data, offsets = unpack_bytes(words)
        is_chunk_start = ~np.isin(
            offsets, find_word_boundaries(data, offsets[:0]), kind="table"
        )
        is_chunk_start[::WORDS_AT_ONCE] = True
        chunks = pack_bytes(data, offsets[is_chunk_start]).view(pa.string())
        ids, _ = _encode_full_texts(tokenizer, chunks)
        token_offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), offsets
        )
        return pack_bytes(ids, token_offsets * ids.itemsize)


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    def encode_text(text: str) -> np.ndarray:
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.int32)

    encoded = list(map(encode_text, texts.to_pylist()))
    counts = np.fromiter(map(len, encoded), np.int64)
    return np.concatenate([np.empty(0, np.int32), *encoded]), counts


def _supports_per_word_encoding(config: dict) -> bool:
    """Check for plain byte-level BPE, where a word's token ids do not depend on adjacent words."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    plain_word_chars = set(
        _make_byte_pre_tokenizer().pre_tokenize_str(LATIN_LETTERS)[0][0]
    )
    space_char = _make_byte_pre_tokenizer().pre_tokenize_str(" ")[0][0]

    def spans_plain_words(token: str) -> bool:
        return (
            space_char in token.lstrip(space_char)
            and set(token) - {space_char} <= plain_word_chars
        )

    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(map(model.get, unsupported_options))
        and not any(map(spans_plain_words, model["vocab"]))
        and all(token["special"] for token in config["added_tokens"])
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
    )


def _make_byte_pre_tokenizer() -> ByteLevel:
    """Create a pre-tokenizer that maps each byte to one character without splitting the text."""
    return ByteLevel(add_prefix_space=False, use_regex=False)
