"""Cross-validate a random forest parameter grid with one pass over the data per tree level.

A tree's bootstrap sample and per-node feature subsets are determined by the seed, the tree's
index and the rows' ``seq``. A smaller or shallower forest is therefore exactly a prefix of a
larger one, truncated to its depth, and one forest per fold and criterion covers all candidates.

In each pass, tasks build label histograms per node, feature and bin. The histograms are aggregated
by tree, and only the best splits are collected. Binning, bootstrapping, splits and leaves follow
the rules of MLlib's forests, so the scores apply to the forest that MLlib fits afterwards.

Each task handles the same few tree indices across all forests. Trees with the same index share a
bootstrap sample and, as long as their splits are identical, the same per-fold histograms.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from offercast.models.dataset import LABEL, Examples
from offercast.operators.scratch import checkpoint

NUM_BINS = 32
# Approximate sample size for computing quantile bin edges. Binning ignores the labels.
BIN_SAMPLE_ROWS = 20_000
# Small blocks distribute evenly across partitions. Each task processes several at a time.
BLOCK_ROWS = 10_000
BLOCKS_PER_BATCH = 20
MIN_PARTITION_ROWS = 250_000
TASKS_PER_CORE = 2
# Maximum total leaves across a task's trees. Histograms for one level take under 1 kB per leaf.
MAX_LEAVES = 2**17

_BLOCK_SCHEMA = "keys binary, folds binary, labels binary, bins binary"
_COUNTS_SCHEMA = "forest long, tree long, counts binary, dtype string"
_SPLITS_SCHEMA = "forest long, tree long, features array<long>, cuts array<long>, shares array<double>"
_SCORES_SCHEMA = "candidate long, fold long, right long, size long"

# Sentinel threshold that no bin exceeds, so a leaf routes all its rows to its left child.
_LEAF = NUM_BINS
_DRAW_BITS = 16
# Up to this depth, a row bitset per node is cheaper than looking up each row's split.
_SET_LEVELS = 7


class ForestParams(NamedTuple):
    trees: int
    max_depth: int
    criterion: str


def can_train_jointly(grid: Sequence[ForestParams]) -> bool:
    """Return whether the forest covering all candidates fits within ``MAX_LEAVES``."""
    return (
        max(p.trees for p in grid) * 2 ** max(p.max_depth for p in grid) <= MAX_LEAVES
    )


def cross_validate(
    examples: Examples, grid: Sequence[ForestParams]
) -> list[tuple[int, int, int]]:
    """Return (grid index, correct predictions, row count) per candidate and held-out fold."""
    criteria = sorted({params.criterion for params in grid})
    if unknown := set(criteria) - set(_IMPURITIES):
        raise ValueError(f"unknown criteria: {sorted(unknown)}")
    seed = examples.settings.seed
    num_features = len(examples.features)
    roots = tuple(
        _Tree(seed, tree_idx, num_features)
        for tree_idx in range(max(p.trees for p in grid))
    )
    forests = [
        _Forest(*key, roots)
        for key in product(range(examples.settings.folds), criteria)
    ]
    max_depth = max(1, *(params.max_depth for params in grid))
    blocks = _build_binned_blocks(examples, len(_plan_workloads(forests, max_depth)))
    for _ in range(max_depth):
        forests = _grow_level(blocks, forests, max_depth)

    scores = (
        blocks.mapInArrow(partial(forest.score, grid), _SCORES_SCHEMA)
        for forest in forests
    )
    totals = (
        reduce(DataFrame.union, scores)
        .groupBy("candidate", "fold")
        .sum("right", "size")
    )
    return [tuple(row) for row in totals.drop("fold").collect()]


def _build_binned_blocks(examples: Examples, num_workloads: int) -> DataFrame:
    """Bin each feature into one byte and pack the rows into blocks that NumPy can read directly."""
    feature_names = examples.features
    seed = lit(examples.settings.seed)
    feature_cols = [col(name).cast("double") for name in feature_names]
    key = xxhash64("seq", seed, lit("bootstrap"))
    stride = math.ceil(examples.size / BIN_SAMPLE_ROWS)
    sample = examples.rows.where(pmod(key, stride) == 0).select(*feature_cols).toArrow()
    bin_edges = [_compute_bin_edges(column.to_numpy()) for column in sample.columns]
    block_rows = BLOCK_ROWS

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, block_rows):
            keys, folds, labels, *features = (
                column.to_numpy() for column in table.columns
            )
            bins = np.column_stack(list(map(np.searchsorted, bin_edges, features)))
            arrays = (
                keys,
                folds.astype(np.int32),
                labels.astype(np.uint8),
                bins.astype(np.uint8),
            )
            columns = [[array.tobytes()] for array in arrays]
            yield pa.record_batch(columns, ["keys", "folds", "labels", "bins"])

    num_cores = examples.spark.sparkContext.defaultParallelism
    num_partitions = min(
        TASKS_PER_CORE * num_cores / num_workloads, examples.size / MIN_PARTITION_ROWS
    )
    rows = examples.with_folds().select(key.alias("key"), "fold", LABEL, *feature_cols)
    return checkpoint(
        rows.mapInArrow(pack_blocks, _BLOCK_SCHEMA).repartition(
            math.ceil(num_partitions)
        )
    )


def _plan_workloads(forests: Sequence[_Forest], max_depth: int) -> list[partial]:
    """Partition the trees among histogram functions, each within ``MAX_LEAVES`` at ``max_depth``."""
    max_trees = max(1, MAX_LEAVES // 2**max_depth)
    group_size = min(len(forests), max_trees)
    num_shards = math.ceil(len(forests[0].trees) / (max_trees // group_size))
    workloads = []
    for start, shard in product(range(0, len(forests), group_size), range(num_shards)):
        group = forests[start : start + group_size]
        first, *others = (
            replace(forest, trees=forest.trees[shard::num_shards]) for forest in group
        )
        workloads.append(partial(first.count, start, others=others))
    return workloads


def _grow_level(
    blocks: DataFrame, forests: Sequence[_Forest], max_depth: int
) -> list[_Forest]:
    """Grow every tree by one level. Workloads are sized for the final depth, ``max_depth``."""

    def select_splits(parts: pa.Table) -> pa.Table:
        forest_idx = parts["forest"][0].as_py()
        tree_idx = parts["tree"][0].as_py()
        level = (
            forests[forest_idx]
            .trees[tree_idx]
            .best_splits(_sum_counts(parts), forests[forest_idx].criterion)
        )
        splits = {name: [array] for name, array in level._asdict().items()}
        return pa.table({"forest": [forest_idx], "tree": [tree_idx], **splits})

    counts = (
        blocks.mapInArrow(count_fn, _COUNTS_SCHEMA)
        for count_fn in _plan_workloads(forests, max_depth)
    )
    splits = (
        reduce(DataFrame.union, counts)
        .groupBy("forest", "tree")
        .applyInArrow(select_splits, _SPLITS_SCHEMA)
    )
    sorted_splits = splits.toArrow().sort_by(
        [("forest", "ascending"), ("tree", "ascending")]
    )
    levels = map(
        _TreeLevel, *(sorted_splits[name].to_numpy() for name in _TreeLevel._fields)
    )
    return [
        replace(f, trees=tuple(tree.grown(next(levels)) for tree in f.trees))
        for f in forests
    ]


class _TreeLevel(NamedTuple):
    """Splits for all nodes at one depth. Node ``n`` has children ``2n`` and ``2n + 1``.

    ``shares`` holds the response rates of these nodes, followed by those of their children.
    """

    features: np.ndarray
    cuts: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class _FoldBatch:
    """A batch of binned rows from a single fold."""

    fold: int
    keys: np.ndarray
    labels: np.ndarray
    bins: np.ndarray

    @classmethod
    def of(
        cls, blocks: Iterable[pa.RecordBatch], only: int | None = None
    ) -> Iterator[_FoldBatch]:
        """Decode a few blocks at a time into per-fold batches, restricted to fold ``only`` if set."""
        dtypes = (np.uint64, np.int32, np.uint8, np.uint8)
        for batch in blocks:
            for start in range(0, len(batch), BLOCKS_PER_BATCH):
                columns = batch.slice(start, BLOCKS_PER_BATCH).to_pydict().values()
                keys, folds, labels, bins = map(
                    np.frombuffer, map(b"".join, columns), dtypes
                )
                arrays = keys, labels, bins.reshape(len(keys), -1)
                for fold in np.flatnonzero(np.bincount(folds)):
                    if only in (None, fold):
                        row_indices = np.flatnonzero(folds == fold)
                        yield cls(
                            int(fold),
                            *(array.take(row_indices, axis=0) for array in arrays),
                        )

    @cached_property
    def above(self) -> np.ndarray:
        """Bitsets of the rows whose bin exceeds a threshold, indexed by feature and threshold."""
        columns = np.pad(self.bins, ((0, -len(self.bins) % 64), (0, 0))).T.copy()
        thresholds = np.arange(_LEAF + 1, dtype=np.uint8)[:, None]
        return np.stack(
            [np.packbits(column > thresholds, axis=1) for column in columns]
        ).view(np.uint64)


@dataclass(frozen=True)
class _Tree:
    seed: int
    number: int
    width: int
    levels: tuple[_TreeLevel, ...] = ()

    def grown(self, level: _TreeLevel) -> _Tree:
        return replace(self, levels=(*self.levels, level))

    def draws(self, keys: np.ndarray) -> np.ndarray:
        """Return a random ``_DRAW_BITS``-bit integer per row by multiply-shift hashing its key."""
        multiplier = self._dice(0).integers(2**64, dtype=np.uint64) | np.uint64(1)
        return (keys * multiplier >> np.uint64(64 - _DRAW_BITS)).view(np.int64)

    def tried_features(self) -> np.ndarray:
        """Sample candidate features without replacement, one column per node at the deepest level."""
        depth = len(self.levels)
        shuffled = self._dice(depth + 1).random((self.width, 2**depth)).argsort(axis=0)
        return shuffled[: math.isqrt(self.width)]

    def splits(self) -> bytes:
        """Serialize the splits into a key for grouping trees that route rows identically."""
        return b"".join(
            features.tobytes() + thresholds.tobytes()
            for features, thresholds, _ in self.levels
        )

    def descend(
        self,
        bins: np.ndarray,
        row_offsets: np.ndarray,
        nodes: np.ndarray | None = None,
        depth: int = 0,
    ) -> Iterator[np.ndarray]:
        """Yield the rows' node indices at each depth, updating the same array in place.

        Traversal starts at the root, or from the given ``nodes`` at ``depth``.
        """
        nodes = (
            np.zeros(len(row_offsets), np.int64)
            if nodes is None
            else nodes.astype(np.int64)
        )
        yield nodes
        for features, thresholds, _ in self.levels[depth:]:
            flat_indices = features.take(nodes)
            flat_indices += row_offsets
            goes_right = bins.take(flat_indices) > thresholds.astype(np.uint8).take(
                nodes
            )
            nodes += nodes
            nodes += goes_right
            yield nodes

    def lowest_nodes(
        self, rows: _FoldBatch, row_indices: np.ndarray, row_offsets: np.ndarray
    ) -> np.ndarray:
        """Return each selected row's deepest node. Upper levels use bitsets to route 64 rows at a time."""
        num_rows = len(rows.keys)
        node_masks = np.full_like(rows.above[0, :1], 2**64 - 1)
        nodes = np.zeros(num_rows, np.uint8)
        upper_levels = self.levels[:_SET_LEVELS]
        for level in upper_levels:
            right_masks = rows.above[level.features, level.cuts]
            right_masks &= node_masks
            nodes += nodes
            nodes += np.unpackbits(
                np.bitwise_or.reduce(right_masks).view(np.uint8), count=num_rows
            )
            if level is not upper_levels[-1]:
                parent_masks = node_masks
                node_masks = right_masks.repeat(2, axis=0)
                node_masks[::2] ^= parent_masks
        *_, nodes = self.descend(
            rows.bins, row_offsets, nodes.take(row_indices), len(upper_levels)
        )
        return nodes

    def best_splits(self, counts: np.ndarray, criterion: str) -> _TreeLevel:
        """Select the next level's splits from counts by candidate feature, node, label and bin.

        A node becomes a leaf if no split reduces its impurity.
        """
        features = self.tried_features()
        impurity = _IMPURITIES[criterion]
        nodes = np.arange(features.shape[1])
        left = (
            counts.reshape(*features.shape, 2, NUM_BINS)
            .cumsum(axis=3)
            .transpose(2, 1, 0, 3)
        )
        left = left.reshape(2, len(nodes), -1).astype(float)
        total = left[:, :, -1:]
        gains = impurity(*total) - impurity(*left) - impurity(*(total - left))
        best, total = gains.argmax(axis=1), total[:, :, 0]
        is_split = gains[nodes, best] > 1e-12 * total.sum(axis=0)
        node_rates = _response_rate(*total)
        if self.levels:
            is_split &= np.repeat(self.levels[-1].cuts != _LEAF, 2)
            node_rates = self.levels[-1].shares[-len(nodes) :]
        child_rates = _response_rate(*left[:, nodes, best]), _response_rate(
            *(total - left[:, nodes, best])
        )
        rates = np.concatenate(
            [node_rates, np.where(is_split, child_rates, node_rates).T.ravel()]
        )
        return _TreeLevel(
            features[best // NUM_BINS, nodes],
            np.where(is_split, best % NUM_BINS, _LEAF),
            rates,
        )

    def leaf_shares(self, depth: int) -> np.ndarray:
        """Return each leaf's predicted response rate when the tree is truncated to ``depth``.

        A subtree whose leaves all predict the same label is pruned to a single leaf.
        """
        if depth == 0:
            return self.levels[0].shares[:1]
        rates = self.levels[depth - 1].shares[-(2**depth) :].copy()
        predictions = rates > 0.5
        for level in reversed(self.levels[:depth]):
            subtrees = predictions.reshape(len(level.cuts), -1)
            pruned_nodes = np.flatnonzero((subtrees == subtrees[:, :1]).all(axis=1))
            rates.reshape(subtrees.shape)[pruned_nodes] = level.shares[
                pruned_nodes, None
            ]
        return rates

    def _dice(self, stream_id: int) -> np.random.Generator:
        return np.random.default_rng([self.number, stream_id, self.seed % 2**64])


@dataclass(frozen=True)
class _Forest:
    """A forest trained on all folds but one and evaluated on the held-out fold."""

    fold: int
    criterion: str
    trees: tuple[_Tree, ...]

    def count(
        self,
        place: int,
        blocks: Iterator[pa.RecordBatch],
        others: Sequence[_Forest] = (),
    ) -> Iterator[pa.RecordBatch]:
        """Yield each tree's bootstrap sample counts by candidate feature, node, label and bin.

        ``place`` is this forest's index. The forests in ``others`` must have the same tree indices;
        they are counted in the same pass and take the subsequent forest indices.
        """
        forests = (self, *others)
        bootstrap_weights = _poisson_quantiles(2**_DRAW_BITS)
        folds = [forest.fold for forest in forests]
        histograms = [
            _SplitHistogram(trees, folds)
            for trees in zip(*(f.trees for f in forests), strict=True)
        ]
        for rows in _FoldBatch.of(blocks):
            for tree, histogram in zip(self.trees, histograms, strict=True):
                histogram.add(rows, bootstrap_weights.take(tree.draws(rows.keys)))
        for tree, histogram in zip(self.trees, histograms, strict=True):
            for forest_idx, counts in enumerate(histogram.totals, place):
                dtype = np.min_scalar_type(int(counts.max())).name
                packed = {"counts": [counts.astype(dtype).tobytes()], "dtype": [dtype]}
                yield pa.record_batch(
                    {"forest": [forest_idx], "tree": [tree.number], **packed}
                )

    def score(
        self, grid: Sequence[ForestParams], blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count correct held-out predictions per batch for each candidate with this criterion."""
        candidates = {
            idx: params
            for idx, params in enumerate(grid)
            if params.criterion == self.criterion
        }
        depths = {params.max_depth for params in candidates.values()}
        leaf_rates = [
            {depth: tree.leaf_shares(depth) for depth in depths} for tree in self.trees
        ]
        for rows in _FoldBatch.of(blocks, only=self.fold):
            labels, row_indices = rows.labels, np.arange(len(rows.labels))
            row_offsets = row_indices * rows.bins.shape[1]
            votes = {idx: np.zeros(len(labels)) for idx in candidates}
            for tree, rates in zip(self.trees, leaf_rates, strict=True):
                # The leading bits of a node's index identify its ancestors.
                nodes = tree.lowest_nodes(rows, row_indices, row_offsets)
                probs_by_depth = {
                    d: rates[d].take(nodes >> (len(tree.levels) - d)) for d in depths
                }
                for idx, params in candidates.items():
                    if tree.number < params.trees:
                        votes[idx] += probs_by_depth[params.max_depth]
            for idx, params in candidates.items():
                num_correct = ((votes[idx] / params.trees > 0.5) == labels).sum()
                row = {
                    "candidate": idx,
                    "fold": self.fold,
                    "right": num_correct,
                    "size": len(labels),
                }
                yield pa.RecordBatch.from_pylist([row])


class _SplitHistogram:
    """Histograms for one tree index across several forests, each excluding its held-out fold."""

    def __init__(self, trees: Sequence[_Tree], folds: Sequence[int]) -> None:
        self.trees = trees
        self.folds = folds
        self.tried = trees[0].tried_features()
        self.totals = np.zeros(
            (len(trees), len(self.tried), self.tried.shape[1] * 2 * NUM_BINS)
        )
        self.alike = defaultdict(list)
        for idx, tree in enumerate(trees):
            self.alike[tree.splits()].append(idx)

    def add(self, rows: _FoldBatch, bootstrap_weights: np.ndarray) -> None:
        """Accumulate weighted row counts, computed once per group of trees with identical splits."""
        in_bag = np.flatnonzero(bootstrap_weights > 0)
        row_offsets = in_bag * rows.bins.shape[1]
        weights = bootstrap_weights.take(in_bag).astype(float)
        label_offsets = rows.labels.take(in_bag) * np.uint8(NUM_BINS)
        for forest_indices in self.alike.values():
            if not (
                training_forests := [
                    idx for idx in forest_indices if self.folds[idx] != rows.fold
                ]
            ):
                continue
            nodes = self.trees[forest_indices[0]].lowest_nodes(
                rows, in_bag, row_offsets
            )
            node_offsets = nodes * (2 * NUM_BINS)
            for feature_slot, features in enumerate(self.tried):
                flat_indices = features.take(nodes)
                flat_indices += row_offsets
                np.add(
                    node_offsets,
                    rows.bins.take(flat_indices) + label_offsets,
                    out=flat_indices,
                )
                counts = np.bincount(flat_indices, weights, self.totals.shape[2])
                for idx in training_forests:
                    self.totals[idx, feature_slot] += counts


def _sum_counts(parts: pa.Table) -> np.ndarray:
    """Sum the per-task histograms, each serialized in the smallest dtype that fits its counts."""
    packed = zip(parts["counts"], parts["dtype"].to_pylist(), strict=True)
    return sum(
        np.frombuffer(part.as_buffer(), dtype).astype(np.int64)
        for part, dtype in packed
    )


def _response_rate(others: np.ndarray, responses: np.ndarray) -> np.ndarray:
    return responses / np.maximum(others + responses, 1)


def _gini(others: np.ndarray, responses: np.ndarray) -> np.ndarray:
    return 2 * others * _response_rate(others, responses)


def _entropy(others: np.ndarray, responses: np.ndarray) -> np.ndarray:
    total = np.maximum(others + responses, 1)
    return sum(
        count * np.log2(total / np.maximum(count, 1)) for count in (others, responses)
    )


# Each function returns a node's impurity weighted by its row count.
_IMPURITIES = {"gini": _gini, "entropy": _entropy}


def _poisson_quantiles(count: int) -> np.ndarray:
    """Build a lookup table mapping ``count`` uniform draws to Poisson(1) bootstrap weights."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
    return np.searchsorted(cdf, (np.arange(count) + 0.5) / count).astype(np.uint8)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the inclusive upper edge of every bin except the last.

    Low-cardinality features get one bin per distinct value.
    """
    distinct = np.unique(values)
    if len(distinct) <= NUM_BINS:
        return distinct[: NUM_BINS - 1]
    return np.unique(
        np.quantile(values, np.arange(1, NUM_BINS) / NUM_BINS, method="lower")
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``rows`` rows; the last may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)
