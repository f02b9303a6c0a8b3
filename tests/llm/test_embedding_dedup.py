"""Test embedding matches and connected components against a brute-force pairwise comparison."""

import math
from unittest.mock import patch

import numpy as np
import pytest

from quotemart.llm import embedding_dedup
from quotemart.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    compute_required_passes,
)
from tests.llm.support import find_connected_components, table, with_conflicting_columns
from tests.support import collect_sorted_rows


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    roots = find_connected_components(
        range(len(labels)), zip(*np.nonzero(adjacency), strict=True)
    )
    return [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in roots.items()
    ]


@pytest.mark.usefixtures("as_if_large")
def test_clusters_exceeding_window_and_tile_size_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((300, 32))
    angles = np.arange(12)[:, None] * 0.15
    vectors = np.concatenate(
        [
            centres,
            centres[:150] + 0.19 * rng.standard_normal((150, 32)),
            centres[200] + 0.14 * rng.standard_normal((150, 32)),
            centres[201] + 0.01 * rng.standard_normal((100, 32)),
            centres[[200] * 60 + [202] * 300],
            np.cos(angles) * centres[203] + np.sin(angles) * centres[204],
        ]
    ).astype(np.float32)
    rng.shuffle(vectors)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    embeddings = table(
        spark, "embeddings", zip(range(len(labels)), vectors, labels, strict=True)
    )
    with patch.object(embedding_dedup, "_TILE_VECTORS", 40):
        assert collect_sorted_rows(
            find_near_duplicate_vectors(embeddings, window=8)
        ) == brute_force_dedup(vectors, labels)


@pytest.mark.parametrize("cloud_cosine", [0.9, 0.96])
def test_finds_duplicate_pairs_in_dense_cluster_of_non_duplicates(spark, cloud_cosine):
    rng = np.random.default_rng(2)

    def rotate_randomly(unit_vectors: np.ndarray, cosine: float) -> np.ndarray:
        orthogonal = rng.standard_normal(unit_vectors.shape)
        orthogonal -= (orthogonal * unit_vectors).sum(
            axis=1, keepdims=True
        ) * unit_vectors
        return cosine * unit_vectors + math.sqrt(
            1 - cosine**2
        ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)

    cluster = rotate_randomly(np.full((3000, 256), 1 / 16), math.sqrt(cloud_cosine))
    vectors = np.concatenate([cluster, rotate_randomly(cluster[:300], 0.9805)]).astype(
        np.float32
    )
    labels = np.zeros(len(vectors), int)
    embeddings = table(
        spark, "embeddings", zip(range(len(labels)), vectors, labels, strict=True)
    )
    actual = collect_sorted_rows(find_near_duplicate_vectors(embeddings, window=8))
    assert sum(not kept for *_, kept in actual) == 300
    assert actual == brute_force_dedup(vectors, labels)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e-30, 2e-30], 1),
        (32, [1e38, 2e38], 1),
    ]
    rows += [(40, [2.0, 1.0], 1), (41, [2.0, 1.0], 1)]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(table(spark, "embeddings", rows))
        )
    ) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in (*range(12), 20, 21, 22)),
        *((vec_id, 2, 30, vec_id == 30) for vec_id in (30, 30, 31, 32)),
        *((vec_id, 1, 40, vec_id == 40) for vec_id in (40, 41)),
    ]


def test_no_vectors(spark):
    assert find_near_duplicate_vectors(table(spark, "embeddings", [])).isEmpty()


def test_required_passes_grow_slowly_with_vector_count():
    small_input_passes, large_input_passes = (
        compute_required_passes(num_vectors, 0.98, 192, 1e-4)
        for num_vectors in (10**3, 10**9)
    )
    assert small_input_passes < large_input_passes < 7 * small_input_passes
