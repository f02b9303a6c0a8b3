"""Locality-sensitive hashing (LSH) for angular distance: each vector hashes to the nearest of many random axes.

This is the cross-polytope hash of Andoni et al., "Practical and Optimal LSH for Angular Distance" (NIPS 2015).
"""

import math

import numpy as np

_BUCKET_SIZE = 4
_MIN_BITS, _MAX_BITS_PER_PART = 6, 9
# Longer codes need more bands, and each band indexes every vector again. So hold this length until buckets are full.
_STEADY_BITS, _FULL_BUCKET_SIZE = 12, 512
_TRIAL_PAIRS = 4_000


def sample_projection_axes(
    dimensions: int, num_vectors: int, cosine: float, miss_rate: float, seed: int
) -> np.ndarray:
    """Sample random unit axes as an array of shape (dimensions, bands, code parts, axes per part).

    The axis count keeps buckets to at most a few hundred entries for ``num_vectors`` uncorrelated vectors. The band
    count is chosen so that a pair with similarity ``cosine`` collides in no band with probability ``miss_rate``.
    """
    rng = np.random.default_rng(seed)
    preferred_bits, required_bits = (
        (num_vectors // size).bit_length() for size in (_BUCKET_SIZE, _FULL_BUCKET_SIZE)
    )
    bits = max(_MIN_BITS, min(preferred_bits, _STEADY_BITS), required_bits)
    num_parts = math.ceil(bits / _MAX_BITS_PER_PART)

    def sample_axes(num_bands: int) -> np.ndarray:
        axes = rng.standard_normal(
            (dimensions, num_bands, num_parts, 2 ** (math.ceil(bits / num_parts) - 1)),
            np.float32,
        )
        return axes / np.linalg.norm(axes, axis=0)

    vectors, noise = rng.standard_normal((2, _TRIAL_PAIRS, dimensions))
    similar_vectors = cosine * vectors + math.sqrt(1 - cosine**2) * noise
    trial_axes = sample_axes(1)
    collision_rate = np.mean(
        hash_codes(vectors, trial_axes) == hash_codes(similar_vectors, trial_axes)
    )
    return sample_axes(math.ceil(math.log(miss_rate) / math.log(1 - collision_rate)))


def hash_codes(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Return each vector's hash code in each band."""
    projections = np.tensordot(vectors.astype(np.float32), axes, axes=1)
    nearest_axis = np.abs(projections).argmax(axis=-1, keepdims=True)
    digits = (
        2 * nearest_axis + (np.take_along_axis(projections, nearest_axis, axis=-1) > 0)
    )[..., 0]
    *_, num_parts, num_axes = axes.shape
    return digits @ (2 * num_axes) ** np.arange(num_parts)
