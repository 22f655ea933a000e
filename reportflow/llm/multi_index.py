"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Vectors are split into two subvectors, each with its own codebook. Centroid pairs form a grid, so
two codebooks of k entries give k^2 cells. Cell ``i * k + j`` corresponds to centroids i and j.
"""

from dataclasses import dataclass, replace

import numpy as np

_BATCH_ROWS = 2048
_KMEANS_PASSES = 12
_CALIBRATION_ROWS = 2048


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in float64, scaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    scaled /= np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled


@dataclass(frozen=True)
class MultiIndex:
    """An index that probes all cells whose squared distance is within ``margin`` of the minimum."""

    codebooks: tuple[np.ndarray, np.ndarray]
    margin: float = 0.0

    @classmethod
    def fit(
        cls, sample: np.ndarray, size: int, cosine: float, recall: float
    ) -> "MultiIndex":
        """Train codebooks of ``size`` centroids and calibrate the margin to the target ``recall``.

        Recall is measured on worst-case pairs, whose similarity is exactly ``cosine``. A sample
        has too few of these, so they are synthesized by rotating sampled vectors towards other
        sampled vectors, which follows the directions in which the data varies.
        """
        rng = np.random.default_rng(0)
        index = cls(
            tuple(_kmeans(half, size, rng) for half in _split_subvectors(sample))
        )
        anchors, others = sample[rng.integers(len(sample), size=(2, _CALIBRATION_ROWS))]
        tangents = others + 1e-3 * rng.standard_normal(others.shape)
        tangents -= anchors * np.sum(tangents * anchors, axis=1, keepdims=True)
        tangents /= np.maximum(np.linalg.norm(tangents, axis=1, keepdims=True), 1e-12)
        # Perturb both vectors of a pair, since the codebooks fit the sample better than new data.
        base = np.sqrt((1 + cosine) / 2) * anchors
        delta = np.sqrt((1 - cosine) / 2) * tangents
        margins = np.zeros(len(anchors))
        for dists, neighbor_dists in zip(
            index._distances(base + delta), index._distances(base - delta)
        ):
            margins += dists[
                np.arange(len(dists)), neighbor_dists.argmin(axis=1)
            ] - dists.min(axis=1)
        return replace(index, margin=float(np.quantile(margins, recall)))

    @property
    def size(self) -> int:
        return len(self.codebooks[0])

    def traverse(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cell ids to probe, with each unit vector's own cell first.

        Runs the multi-sequence algorithm, vectorized over all inputs. With both codebooks sorted
        by distance, the frontier holds the nearest unvisited cell of each grid row. The closest
        frontier cell is probed next, until its distance exceeds the margin.
        """
        distances = self._distances(vectors)
        first_order, second_order = (
            np.argsort(d, axis=1, kind="stable") for d in distances
        )
        first, second = (
            np.sort(d, axis=1) - d.min(axis=1, keepdims=True) for d in distances
        )
        second = np.pad(second, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = first[:, : (first <= self.margin).sum(axis=1).max()].copy()
        visited = np.zeros(frontier.shape, np.int32)
        rows, probes = np.arange(len(vectors)), []
        while len(rows):
            i = frontier[rows].argmin(axis=1)
            within_margin = frontier[rows, i] <= self.margin
            rows, i = rows[within_margin], i[within_margin]
            j = visited[rows, i]
            probes.append(
                (rows, first_order[rows, i] * self.size + second_order[rows, j])
            )
            visited[rows, i] += 1
            frontier[rows, i] = first[rows, i] + second[rows, j + 1]
        return tuple(np.concatenate(parts) for parts in zip(*probes))

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [
            _distances(half, codebook)
            for half, codebook in zip(_split_subvectors(vectors), self.codebooks)
        ]


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return np.sum(centroids**2, axis=1) - 2 * points @ centroids.T


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = points[rng.choice(len(points), k, replace=False)]
    batches = np.array_split(points, -(-len(points) // _BATCH_ROWS))
    for _ in range(_KMEANS_PASSES):
        nearest = np.concatenate(
            [_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(nearest, minlength=k)[:, None]
        np.add.at(sums, nearest, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
