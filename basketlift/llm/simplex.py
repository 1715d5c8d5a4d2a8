"""Lower and upper bounds on the distance between two vectors, using only their distances to a few pivots.

The pivots are the vertices of a base simplex. A vector's distances to them define an apex over that base: they fix
its projection onto the base's subspace and its altitude, but not the direction of the orthogonal component. Two apexes
are closest when those directions agree and furthest when they are opposite. See Connor, Vadicamo and Rabitti,
"High-dimensional simplexes for supermetric search" (2017). All distances in this module are squared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A candidate pivot is skipped if it would raise the condition number of the base's Gram matrix above this limit.
MAX_CONDITION_NUMBER = 1e6
# Bounds are widened by this fraction of the distances to the first pivot. Within the condition number limit, rounding
# error is less than a tenth of that, so the bounds always contain the true distance.
BOUND_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Simplex:
    """Pivots, starting with the origin, and the matrix mapping dot products with the others to base coordinates."""

    pivots: np.ndarray
    to_foot: np.ndarray

    @classmethod
    def spanning(cls, candidates: np.ndarray) -> Simplex:
        """Build a simplex from the origin and greedily chosen, linearly independent rows of an integer matrix."""
        edges = candidates[:0]
        for candidate in candidates:
            extended_edges = np.vstack([edges, candidate])
            min_eigenvalue, max_eigenvalue = np.linalg.eigvalsh(
                extended_edges @ extended_edges.T
            )[[0, -1]]
            if min_eigenvalue * MAX_CONDITION_NUMBER > max_eigenvalue:
                edges = extended_edges
        vertices = np.linalg.cholesky(edges @ edges.T)
        return cls(np.insert(edges, 0, 0, axis=0), np.linalg.inv(vertices).T)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the exact squared distance from each vector to each pivot."""
        return np.column_stack(
            [squared_distances(vectors, pivot) for pivot in self.pivots]
        )

    def apexes(self, distances: np.ndarray) -> np.ndarray:
        """Convert each row of pivot distances to an apex: its coordinates in the base, followed by its altitude."""
        dot_products = (
            distances[:, :1]
            - distances[:, 1:]
            + squared_distances(self.pivots[1:], self.pivots[0])
        ) / 2
        coords = dot_products @ self.to_foot
        return np.column_stack(
            [
                coords,
                np.sqrt(np.maximum(distances[:, 0] - np.square(coords).sum(axis=1), 0)),
            ]
        )


def distance_bounds(
    apexes: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices of lower and upper bounds on the pairwise squared distances between `apexes` and `others`."""
    squared_norm_sums = np.square(apexes).sum(axis=1)[:, None] + np.square(others).sum(
        axis=1
    )
    midpoint = squared_norm_sums - 2 * apexes[:, :-1] @ others[:, :-1].T
    half_width = (
        2 * np.outer(apexes[:, -1], others[:, -1]) + BOUND_TOLERANCE * squared_norm_sums
    )
    return midpoint - half_width, midpoint + half_width


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return exact squared distances from integer `vectors` to a single vector or to the matching rows of `others`."""
    differences = vectors - others
    return np.einsum("ij,ij->i", differences, differences)
