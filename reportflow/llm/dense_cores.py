"""Dense clusters of vectors whose members are linked without pairwise comparison.

Two vectors within half the threshold angle of a centroid are linked, by the triangle inequality.
The links inside such a *core* can therefore be counted directly, even for billions of pairs.
"""

import math
from dataclasses import dataclass

import numpy as np

from reportflow.llm.multi_index import normalize_rows

# This sample size detects clusters that hold at least about 0.1% of all vectors.
_SAMPLE_ROWS, _LEAST_CROWD = 4096, 4
_ANGLE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class DenseCores:
    """Core centroids, far enough apart that members of different cores are never linked."""

    centres: np.ndarray
    least_cosine: float

    @classmethod
    def find(cls, sample: np.ndarray, threshold: float) -> "DenseCores":
        """Build cores from the dense clusters in a sample of unit vectors, largest first."""
        sample, angle = sample[:_SAMPLE_ROWS], math.acos(threshold)
        adjacency = np.vstack(
            [rows @ sample.T >= threshold for rows in np.array_split(sample, 8)]
        )
        degrees = adjacency.sum(axis=1)
        centroids = sample[:0]
        while degrees[leader := degrees.argmax()] >= _LEAST_CROWD:
            centroid = normalize_rows(
                sample[adjacency[leader]].mean(axis=0, keepdims=True)
            )
            if (centroids @ centroid.T < math.cos(2 * angle)).all():
                centroids = np.vstack([centroids, centroid])
            degrees[adjacency[leader]] = degrees[leader] = 0
        radius = angle / 2 - _ANGLE_TOLERANCE
        return cls(centroids, math.cos(radius) if radius > 0 else math.inf)

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's core id, or -1 if it belongs to no core."""
        assignments = np.full(len(unit_vectors), -1)
        rows, core_ids = np.nonzero(unit_vectors @ self.centres.T >= self.least_cosine)
        assignments[rows] = core_ids
        return assignments
