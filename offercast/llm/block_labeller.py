"""Classify page blocks as main text or boilerplate, using the whole page as context.

Each block has three feature vectors: the sum of learnt embeddings for the tags and names on its DOM
path, the mean of learnt embeddings for its hashed words, and a few shape features of its line.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offercast.llm import lstm
from offercast.llm.html_blocks import Block, Element
from offercast.llm.page_examples import LabelledPage
from offercast.llm.text import Words

PATH_TOKENS, PATH_WIDTH = 2_048, 24
WORD_BUCKETS, WORD_WIDTH = 8_192, 4
NUM_SHAPE_FEATURES = 9
HIDDEN_SIZE = 24

PAGES_PER_BATCH = 32
EPOCHS = 7
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.05


class TokenBag(NamedTuple):
    """A sparse bag of tokens, each with its embedding column, block index and weight."""

    columns: np.ndarray
    blocks: np.ndarray
    shares: np.ndarray | float

    def summed(self, embeddings: np.ndarray, num_blocks: int) -> list[np.ndarray]:
        return [
            np.bincount(self.blocks, row[self.columns] * self.shares, num_blocks)
            for row in embeddings
        ]

    def gradient(self, output_grads: np.ndarray, num_columns: int) -> np.ndarray:
        return np.array(
            TokenBag(self.blocks, self.columns, self.shares).summed(
                output_grads, num_columns
            )
        )


@dataclass(frozen=True)
class Batch:
    """Block features for a batch of pages, with the number of blocks per page."""

    paths: TokenBag
    words: TokenBag
    shapes: list[np.ndarray]
    lengths: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[list[Block]], path_tokens: dict[str, int]) -> Batch:
        texts, elements, lines, closed, opened = zip(
            *chain.from_iterable(pages), strict=True
        )
        path_ids = pa.array(
            _PathTokenIndex(path_tokens).columns(elements), pa.list_(pa.int64())
        )
        words = Words.of(pc.ascii_lower(pa.array(texts, pa.string())))
        buckets = (words.hashes() % WORD_BUCKETS).astype(np.int64)
        line_ids = np.cumsum(
            [line is not previous for previous, line in pairwise((None, *lines))]
        )
        shape_features = [
            np.ones(len(texts)),
            np.log1p(np.minimum(np.bincount(line_ids, words.counts)[line_ids], 200)) / 2
            - 1,
            2 * np.array([line.link_share for line in lines]),
            np.array([line.text.endswith(".") for line in lines]),
            *(np.minimum(tag_counts, 5) / 2 for tag_counts in (closed, opened)),
            *(np.greater(tag_counts, 1) for tag_counts in (closed, opened)),
            np.diff(line_ids, prepend=0) == 0,
        ]
        return cls(
            TokenBag(
                path_ids.flatten().to_numpy(),
                path_ids.value_parent_indices().to_numpy(),
                1.0,
            ),
            TokenBag(buckets, words.owners, 1 / words.counts[words.owners]),
            shape_features,
            np.array([len(page) for page in pages]),
        )

    def inputs(self, weights: lstm.Weights) -> np.ndarray:
        num_blocks = self.lengths.sum()
        path_features = self.paths.summed(weights["paths"], num_blocks)
        word_features = self.words.summed(weights["words"], num_blocks)
        return np.column_stack(path_features + word_features + self.shapes).astype(
            weights["gates"].dtype
        )


class BlockLabeller(NamedTuple):
    """An LSTM block classifier. Tags and names missing from ``path_tokens`` are ignored."""

    path_tokens: dict[str, int]
    weights: lstm.Weights

    @classmethod
    def fit(cls, examples: Sequence[LabelledPage], seed: int = 0) -> BlockLabeller:
        """Minimise the logistic loss over the labelled blocks with Adam."""
        page_counts = Counter()
        for page in examples:
            seen = {}
            for block in page.blocks:
                seen |= dict.fromkeys(block.element.path_after(seen))
            tokens = {
                _innermost_block_token(block.element) for block in page.blocks
            }.union(*map(_element_tokens, seen))
            page_counts.update(sorted(tokens))
        frequent_tokens = [
            token for token, count in page_counts.most_common(PATH_TOKENS) if count > 1
        ]
        path_tokens = {
            token: token_id for token_id, token in enumerate(frequent_tokens)
        }

        rng = np.random.default_rng(seed)
        batches = []
        order = rng.permutation(len(examples))
        for start in range(0, len(order), PAGES_PER_BATCH):
            pages = [
                examples[index] for index in order[start : start + PAGES_PER_BATCH]
            ]
            labels = np.array([label for page in pages for label in page.labels], float)
            batches.append(
                (Batch.of([page.blocks for page in pages], path_tokens), labels)
            )

        weights = lstm.init_weights(
            PATH_WIDTH + WORD_WIDTH + NUM_SHAPE_FEATURES, HIDDEN_SIZE, rng
        )
        weights["paths"] = np.zeros((PATH_WIDTH, len(path_tokens)), np.float32)
        weights["words"] = np.zeros((WORD_WIDTH, WORD_BUCKETS), np.float32)
        first_moments = dict.fromkeys(weights, 0)
        second_moments = dict.fromkeys(weights, 0)
        batch_order = np.concatenate(
            [rng.permutation(len(batches)) for _ in range(EPOCHS)]
        )
        for step, batch_index in enumerate(batch_order, start=1):
            bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            learning_rate = LEARNING_RATE * min(1, 2 - 2 * step / len(batch_order))
            for name, gradient in loss_gradients(
                weights, *batches[batch_index]
            ).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
                update = (
                    bias_correction
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-6)
                )
                weights[name] -= learning_rate * (update + WEIGHT_DECAY * weights[name])
        return cls(path_tokens, weights)

    def is_main(self, pages: Sequence[list[Block]]) -> np.ndarray:
        """Predict whether each block is main text, in input order."""
        if not any(pages):
            return np.zeros(0, bool)
        batch = Batch.of(pages, self.path_tokens)
        inputs = batch.inputs(self.weights)
        trace = lstm.forward_steps(self.weights, inputs, batch.lengths)
        return lstm.compute_logits(self.weights, trace, len(inputs)) > 0


def loss_gradients(
    weights: lstm.Weights, batch: Batch, labels: np.ndarray
) -> lstm.Weights:
    """Compute the gradients of the mean logistic loss. Blocks with NaN labels contribute zero."""
    trace = list(lstm.forward_steps(weights, batch.inputs(weights), batch.lengths))
    probabilities = (
        1 + np.tanh(lstm.compute_logits(weights, trace, len(labels)) / 2)
    ) / 2
    logit_grads = np.nan_to_num(probabilities - labels) / len(labels)
    gradients, input_grads = lstm.backpropagate(
        weights, trace, logit_grads.astype(weights["gates"].dtype)
    )
    path_grads, word_grads, _ = np.split(
        input_grads.T, [PATH_WIDTH, PATH_WIDTH + WORD_WIDTH]
    )
    return gradients | {
        "paths": batch.paths.gradient(path_grads, weights["paths"].shape[1]),
        "words": batch.words.gradient(word_grads, WORD_BUCKETS),
    }


class _PathTokenIndex:
    """Caches the known token ids on each element's path, building on those of its parent."""

    def __init__(self, vocabulary: dict[str, int]) -> None:
        self._known = vocabulary
        self._on_path: dict[Element | None, frozenset[int]] = {None: frozenset()}

    def columns(self, elements: Iterable[Element]) -> list[list[int]]:
        """Return each element's distinct path token ids, plus one for its innermost block."""
        return [
            sorted(self._of_path(e) | self._numbers([_innermost_block_token(e)]))
            for e in elements
        ]

    def _of_path(self, element: Element) -> frozenset[int]:
        for node in element.path_after(self._on_path):
            parent_ids = self._on_path[node.parent]
            node_ids = self._numbers(_element_tokens(node))
            self._on_path[node] = (
                parent_ids if node_ids <= parent_ids else parent_ids | node_ids
            )
        return self._on_path[element]

    def _numbers(self, tokens: list[str]) -> set[int]:
        return {self._known[token] for token in tokens if token in self._known}


def _element_tokens(element: Element) -> list[str]:
    """Return tag and name tokens, prefixed on frame and inline elements, where meanings differ."""
    prefix = "^" if element.is_frame else "+" if element.is_inline else ""
    return [f"{prefix}<{element.tag}", *(prefix + name for name in element.names)]


def _innermost_block_token(element: Element) -> str:
    return f">{element.block_tag}"
