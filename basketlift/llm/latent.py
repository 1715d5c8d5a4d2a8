"""Randomized truncated SVD of a bounded sample of sparse vectors, without densifying the matrix."""

from __future__ import annotations

import numpy as np

from basketlift.llm.arrays import list_offsets
from basketlift.llm.terms import SparseVectors

# Oversampling dimensions and power iterations, both of which improve the accuracy of the leading singular vectors.
SPARE_DIRECTIONS, POWER_STEPS = 16, 3


def top_singular_vectors(
    vectors: SparseVectors, n_terms: int, dimensions: int
) -> np.ndarray:
    """Return the leading right singular vectors of the sparse matrix as float32 columns.

    Uses subspace iteration with a fixed random seed, as in Halko, Martinsson and Tropp, "Finding structure with
    randomness" (2011). The result is exact for at most `dimensions + SPARE_DIRECTIONS` input vectors.
    """
    n_vectors = len(vectors.lengths)
    basis = np.random.default_rng(0).standard_normal(
        (n_vectors, min(dimensions + SPARE_DIRECTIONS, n_vectors))
    )
    for _ in range(POWER_STEPS):
        basis = np.linalg.qr(
            multiply(vectors, _transpose_multiply(vectors, basis, n_terms))
        )[0]
    eigenvalues, eigenvectors = np.linalg.eigh(
        basis.T @ multiply(vectors, _transpose_multiply(vectors, basis, n_terms))
    )
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max(initial=0))[::-1][
        :dimensions
    ]
    return _transpose_multiply(
        vectors,
        basis @ eigenvectors[:, top_indices] / np.sqrt(eigenvalues[top_indices]),
        n_terms,
    )


def multiply(vectors: SparseVectors, matrix: np.ndarray) -> np.ndarray:
    """Compute `vectors @ matrix`, where `matrix` is dense with one row per term."""
    offsets = list_offsets(vectors.lengths)
    weights = vectors.weights.astype(matrix.dtype)
    products = np.zeros((len(vectors.lengths), matrix.shape[1]))
    for row, row_slice in enumerate(map(slice, offsets, offsets[1:])):
        products[row] = weights[row_slice] @ matrix.take(
            vectors.terms[row_slice], axis=0
        )
    return products


def _transpose_multiply(
    vectors: SparseVectors, matrix: np.ndarray, n_terms: int
) -> np.ndarray:
    """Compute `vectors.T @ matrix`, where `matrix` is dense with one row per vector."""
    offsets = list_offsets(vectors.lengths)
    sums = np.zeros((n_terms, matrix.shape[1]), np.float32)
    for row, row_slice in zip(
        matrix.astype(np.float32), map(slice, offsets, offsets[1:])
    ):
        sums[vectors.terms[row_slice]] += np.outer(
            vectors.weights[row_slice].astype(np.float32), row
        )
    return sums
