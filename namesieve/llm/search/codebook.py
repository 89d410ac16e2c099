"""The codebook of a vector index: a random rotation and the centroids of its inverted lists."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Dimensions per block, used both to store rotated vectors and to accumulate distances.
BLOCK_DIMENSIONS = 16
_KMEANS_ITERATIONS = 10


class Codebook(NamedTuple):
    """A two-level coarse quantiser whose centroids are unit vectors in the rotated space.

    Attributes:
        groups: the centroid of each group of neighbouring inverted lists.
        centres: the centroid of each list, ordered by group so that nearby lists have nearby ids.
        group_offsets: the offset of each group's first list in ``centres``.
    """

    rotation: np.ndarray
    groups: np.ndarray
    centres: np.ndarray
    group_offsets: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.rotation)

    @property
    def block_names(self) -> list[str]:
        return [
            f"block_{start}" for start in range(0, self.dimensions, BLOCK_DIMENSIONS)
        ]

    def directions(self, vectors: np.ndarray) -> np.ndarray:
        """L2-normalise and rotate the vectors."""
        return (vectors / lengths(vectors)[:, None] @ self.rotation).astype(np.float32)

    def affinities(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cosine similarity between each unit vector and each list centroid."""
        return unit_vectors @ self.centres.T

    def nearest_groups(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the id of the nearest group for each unit vector."""
        return (unit_vectors @ self.groups.T).argmax(axis=1)

    def nearest_lists(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the id of the nearest list within each unit vector's nearest group."""
        group_ids = self.nearest_groups(unit_vectors)
        list_ids = self.group_offsets[group_ids]
        for group in np.unique(group_ids):
            centroids = self.centres[
                self.group_offsets[group] : self.group_offsets[group + 1]
            ]
            list_ids[group_ids == group] += (
                unit_vectors[group_ids == group] @ centroids.T
            ).argmax(axis=1)
        return list_ids


def fit_codebook(sample: np.ndarray, n_groups: int, seed: int) -> Codebook:
    """Generate a random rotation and fit the group centroids, starting with one list per group."""
    rng = np.random.default_rng(seed)
    dimensions = sample.shape[1]
    rotation, upper_triangular = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
    rotation *= np.sign(np.diag(upper_triangular))
    centroids = np.zeros((1, dimensions), np.float32)
    if len(sample):
        unit_vectors = (sample / lengths(sample)[:, None] @ rotation).astype(np.float32)
        centroids = fit_centroids(unit_vectors, n_groups, seed)
    return Codebook(rotation, centroids, centroids, np.arange(len(centroids) + 1))


def fit_centroids(
    unit_vectors: np.ndarray, max_centroids: int, seed: int
) -> np.ndarray:
    """Fit centroids with spherical k-means. The result is independent of input order."""
    # Deduplicate so that a frequent vector can't seed many centroids and leave their lists empty.
    points = np.unique(unit_vectors, axis=0)
    centroids = points[
        np.random.default_rng(seed).permutation(len(points))[:max_centroids]
    ]
    for _ in range(_KMEANS_ITERATIONS):
        # Include each centroid in its own sum so that an empty cluster keeps its centroid.
        sums = centroids.copy()
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


def split_column_blocks(matrix: np.ndarray) -> list[np.ndarray]:
    """Split a matrix into contiguous arrays of up to ``BLOCK_DIMENSIONS`` columns."""
    split_indices = range(BLOCK_DIMENSIONS, matrix.shape[1], BLOCK_DIMENSIONS)
    return [
        np.ascontiguousarray(block) for block in np.hsplit(matrix, list(split_indices))
    ]


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each non-zero vector in float64, rescaling to avoid overflow."""
    max_abs = np.abs(vectors).max(axis=1).astype(np.float64)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)
