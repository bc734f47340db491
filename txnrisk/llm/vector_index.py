"""An inverted-file index of unit vectors with product-quantized residuals (Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_CODEBOOK_SIZE = 256
_KMEANS_ITERATIONS = 8


@dataclass(frozen=True)
class IvfPqIndex:
    """An IVF-PQ index with one row of ``centroids`` per inverted list and one of the ``codebooks`` per subspace."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, num_subspaces: int, seed: int
    ) -> IvfPqIndex:
        """Train the coarse and product quantizers. The width of ``sample`` must be a multiple of ``num_subspaces``."""
        rng = np.random.default_rng(seed)
        sample = sample.astype(np.float32)
        centroids = _fit_kmeans(sample, num_lists, rng)
        residuals = sample - centroids[_nearest_centroids(sample, centroids)]
        return cls(
            centroids,
            np.stack(
                [
                    _fit_kmeans(subvectors, _CODEBOOK_SIZE, rng)
                    for subvectors in np.hsplit(residuals, num_subspaces)
                ]
            ),
        )

    @property
    def width(self) -> int:
        return self.centroids.shape[1]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's list id, per-subspace codes and quantization error (distance to its reconstruction)."""
        list_ids = _nearest_centroids(vectors, self.centroids)
        residuals = vectors - self.centroids[list_ids]
        codes = list(
            map(
                _nearest_centroids,
                np.hsplit(residuals, len(self.codebooks)),
                self.codebooks,
            )
        )
        reconstructed = np.hstack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes)]
        )
        return (
            list_ids,
            np.stack(codes, axis=1).astype(np.uint8),
            np.linalg.norm(residuals - reconstructed, axis=1),
        )

    def probes(
        self, vectors: np.ndarray, list_ids: np.ndarray, margin: float
    ) -> np.ndarray:
        """Return a (vector, list) mask of lists whose boundary with the vector's own is within ``margin`` of it."""
        distances = _squared_distances(vectors, self.centroids)
        excess = distances - np.take_along_axis(distances, list_ids[:, None], axis=1)
        return (
            excess
            <= 2
            * margin
            * np.sqrt(_squared_distances(self.centroids[list_ids], self.centroids))
            + 1e-6
        )

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from lookup tables: a row per encoded vector in the list, a column per query."""
        residuals = (queries - self.centroids[list_id]).astype(np.float32)
        squared = np.zeros((len(codes), len(queries)), np.float32)
        for codebook, subvectors, code in zip(
            self.codebooks, np.hsplit(residuals, len(self.codebooks)), codes.T
        ):
            squared += _squared_distances(codebook, subvectors)[code]
        return np.sqrt(squared)


def normalize_vectors(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """L2-normalize finite, non-zero vectors, then truncate or zero-pad them to ``width``.

    Neither truncation nor padding increases the distance between two vectors, so no index width reduces recall.
    """
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(width, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :width]


def cosine_to_distance(cosine: float) -> float:
    """Return the Euclidean distance between two unit vectors with the given cosine similarity."""
    return math.sqrt(2 - 2 * cosine)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1), 0
    )


def _nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_squared_norms = (centres**2).sum(axis=1) / 2
    chunks = np.array_split(points, math.ceil(len(points) / 1024))
    return np.concatenate(
        [(chunk @ centres.T - half_squared_norms).argmax(axis=1) for chunk in chunks]
    )


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:num_clusters]]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T],
            axis=1,
        )
        centroids[cluster_sizes > 0] = (
            sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
        )
    return centroids
