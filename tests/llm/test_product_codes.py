"""Tests for ball trees and product quantization, using brute-force k-means as the reference."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from offercast.llm import anchors, product_codes, queries
from offercast.llm.anchors import LEAF, BallTree
from offercast.llm.product_codes import Codebooks, QuantizerConfig, with_group_errors
from offercast.operators.small_tables import constant_table
from tests.llm.support import with_conflicting_columns
from tests.support import to_sorted_rows


def make_embeddings_df(spark, rows):
    df = constant_table(spark, rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(df, "code error part tree length count entry")


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_k_means(
    vectors, config: QuantizerConfig, dtype: type = np.int64
) -> tuple:
    """Compute codebooks, codes and quantization errors. ``vectors`` must be sorted by ID."""
    scaled_vectors = np.array(
        [[math.floor(config.scale * x) for x in v] for v in vectors], dtype
    )
    codebooks, codes, errors = [], [], 0
    for subvectors in np.split(scaled_vectors, config.parts, axis=1):
        codebook = subvectors[: config.entries].copy()
        for _ in range(config.rounds):
            assignments = squared_distances(subvectors, codebook).argmin(axis=1)
            for cluster_id, count in Counter(assignments.tolist()).items():
                codebook[cluster_id] = (
                    subvectors[assignments == cluster_id].sum(axis=0) // count
                )
        distances = squared_distances(subvectors, codebook)
        codebooks.append(codebook)
        codes.append(distances.argmin(axis=1))
        errors = errors + distances.min(axis=1)
    return (
        np.array(codebooks),
        [bytes(code) for code in np.array(codes).T.tolist()],
        errors.tolist(),
    )


def generate_clustered_vectors(num_vectors: int, dim: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dim))
    return (
        centres[np.arange(num_vectors) % 12] + rng.normal(size=(num_vectors, dim)) / 20
    )


POINTS = {
    "clusters": (1_024 * generate_clustered_vectors(3_000, 6, 0)).astype(np.int64),
    "a grid full of ties": np.random.default_rng(1).integers(-3, 4, (3_000, 2)),
    "no structure": np.random.default_rng(2).integers(-500, 500, (2_000, 16)),
    "copies": np.tile([[5, -7], [5, -7], [6, -7]], (400, 1)),
    "too large for floats": 2**40 + np.random.default_rng(3).integers(-2, 3, (300, 3)),
    "one point": np.array([[-128]]),
}


@pytest.mark.parametrize("points", POINTS.values(), ids=POINTS)
def test_ball_tree_assignments_and_totals_match_brute_force(points, monkeypatch):
    monkeypatch.setattr(anchors, "LEAF_POINTS", 8)
    tree = BallTree.from_bytes(BallTree.build(points).to_bytes())
    centroids = points[:40]
    assignments = squared_distances(points, centroids).argmin(axis=1)
    counts, sums = tree.totals(centroids)
    assert tree.assign(centroids).tolist() == assignments.tolist()
    assert (
        counts.tolist() == np.bincount(assignments, minlength=len(centroids)).tolist()
    )
    assert all(
        (sums[i] == points[assignments == i].sum(axis=0)).all()
        for i in range(len(centroids))
    )


def test_each_node_caches_its_sum_and_bounds_its_points():
    points = POINTS["clusters"]
    tree = BallTree.build(points)
    assert (tree.points == points[tree.order]).all() and len(set(tree.order)) == len(
        points
    )
    assert tree.counts[tree.first_child == LEAF].max() <= anchors.LEAF_POINTS
    for node, (start, count) in enumerate(zip(tree.starts, tree.counts, strict=True)):
        node_points = tree.points[start : start + count]
        assert (tree.sums[node] == node_points.sum(axis=0)).all()
        assert (
            np.linalg.norm(node_points - node_points.mean(axis=0), axis=1).max()
            <= tree.radii[node] + 1e-6
        )


def test_clustered_points_are_assigned_at_node_level():
    points = POINTS["clusters"]
    assignments = BallTree.build(points).owners(points[[*range(12), 0, 1]])
    assert len(assignments.balls) < 30 and len(assignments.points) == 0


@pytest.mark.parametrize("distance", [0, 2**12, 2**24, 2**41])
def test_rounding_does_not_prune_tied_centroids_at_large_offsets(distance, monkeypatch):
    monkeypatch.setattr(anchors, "LEAF_POINTS", 4)
    rng = np.random.default_rng(distance)
    for dim in [1, 2, 3, 5] * 5:
        points = rng.integers(-4, 5, (300, dim)) + distance * rng.integers(
            -1, 2, (300, 1)
        )
        centroids = points[:30] + rng.integers(-1, 2, (30, dim))
        expected = squared_distances(
            points.astype(object), centroids.astype(object)
        ).argmin(axis=1)
        assert BallTree.build(points).assign(centroids).tolist() == expected.tolist()


def test_quantize_embeddings_matches_reference_k_means(spark, sample_dir):
    embeddings_df = queries.table(spark, sample_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    ids, vectors, labels = zip(*to_sorted_rows(embeddings_df), strict=True)
    codebooks, codes, errors = reference_k_means(vectors, QuantizerConfig())
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    error_by_label = Counter()
    for label, error in zip(labels, errors, strict=True):
        error_by_label[label] += error
    rows = zip(ids, codes, errors, labels, strict=True)
    expected = [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, code, error, label in rows
    ]
    assert to_sorted_rows(queries.quantize_embeddings(spark, sample_dir)) == expected


def test_quantization_matches_reference_with_multiple_blocks_and_skewed_data(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(product_codes, "BLOCK_COMPONENTS", 1_500)
    vectors = generate_clustered_vectors(4_000, 6, 4)
    config = QuantizerConfig(parts=3, entries=20, rounds=3, scale=16)
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist())).repartition(
        5
    )
    expected_codebooks, codes, errors = reference_k_means(vectors, config)
    Codebooks.fit(embeddings_df, config).save(spark, f"{tmp_path}/codebooks.json")
    codebooks = Codebooks.load(spark, f"{tmp_path}/codebooks.json")
    encoded_df = codebooks.encode(embeddings_df).select(
        "vec_id", "code", "error", codebooks.decode("code")
    )
    _, *actual, decoded = map(list, zip(*to_sorted_rows(encoded_df), strict=True))
    assert codebooks.entries.tolist() == expected_codebooks.tolist() and actual == [
        codes,
        errors,
    ]
    assert ((np.floor(16 * vectors) - 16 * np.array(decoded)) ** 2).sum(
        axis=1
    ).tolist() == errors


def test_handles_invalid_vectors_and_null_or_duplicate_ids(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    unencodable_vectors = [[], [1.0], [1e300, 0.0]]
    valid_vectors = [[-0.0001, 0.0], [0.5, 2e6], [0.5, 2e6], [-0.25, 1.0], [3.0, 1.9e6]]
    ids = [-1, 0, 0, 1, None]
    embeddings_df = make_embeddings_df(
        spark,
        [
            *enumerate(invalid_vectors + unencodable_vectors, -20),
            *zip(ids, valid_vectors, strict=True),
        ],
    )
    config = QuantizerConfig(parts=2, entries=3, rounds=2)
    _, codes, errors = reference_k_means(valid_vectors, config, object)
    result_df = (
        Codebooks.fit(embeddings_df, config)
        .encode(embeddings_df)
        .select("vec_id", "code", "error")
    )
    expected = [
        *zip(ids, codes, errors, strict=True),
        *((vec_id, None, None) for vec_id in (-16, -15, -14)),
    ]
    assert Counter(to_sorted_rows(result_df)) == Counter(expected)


def test_quantization_error_is_null_on_int64_overflow(spark):
    embeddings_df = make_embeddings_df(spark, [(0, [0.0]), (1, [1e9])])
    codebooks = Codebooks.fit(
        embeddings_df, QuantizerConfig(parts=1, entries=1, rounds=0)
    )
    assert to_sorted_rows(
        codebooks.encode(embeddings_df).select("vec_id", "error")
    ) == [(0, 0), (1, None)]


def test_fit_accepts_empty_input_and_rejects_indivisible_dimension(spark):
    empty_codebooks = Codebooks.fit(make_embeddings_df(spark, []))
    assert empty_codebooks.encode(make_embeddings_df(spark, [])).count() == 0
    assert (
        empty_codebooks.encode(make_embeddings_df(spark, [(0, [1.0] * 4)])).first().code
        is None
    )
    with pytest.raises(ValueError, match="equal parts"):
        Codebooks.fit(make_embeddings_df(spark, [(0, [1.0] * 6)]))


@pytest.mark.usefixtures("nothing_is_small")
def test_errors_are_summed_by_label_with_nulls_as_one_group(spark):
    rows = [(i, None if i < 40 else i % 2, i) for i in range(44)]
    encoded_df = constant_table(spark, rows, "vec_id long, label int, error long")
    totals_df = with_group_errors(
        with_conflicting_columns(encoded_df, "total"), "label", "total"
    )
    assert Counter(to_sorted_rows(totals_df.select("label", "total"))) == {
        (None, 780): 40,
        (0, 82): 2,
        (1, 84): 2,
    }
