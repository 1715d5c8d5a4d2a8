"""Exact nearest-neighbour search over sparse unit vectors, using a block-max inverted index."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from basketlift.llm.arrays import list_offsets, parent_indices, concat_ranges, find_runs
from basketlift.llm.terms import SparseVectors

BLOCK_SIZE = 32
# Round cosines to this many decimals before comparing, so that summation order cannot affect ties.
DECIMALS = 12


@dataclass(frozen=True)
class BlockMaxIndex:
    """Inverted index whose posting lists are split into segments, one per block of vector slots.

    The segments of term `t` span `first_piece[t]` to `first_piece[t + 1]`, exclusive. The `piece_*` arrays hold each
    segment's block, maximum weight, and offset and length in the postings. Each posting stores its vector's offset
    within that block.
    """

    vector_of_slot: np.ndarray
    places_in_block: np.ndarray
    weights: np.ndarray
    first_piece: np.ndarray
    piece_block: np.ndarray
    piece_max: np.ndarray
    piece_start: np.ndarray
    piece_length: np.ndarray

    @classmethod
    def of(cls, vectors: SparseVectors, n_terms: int) -> BlockMaxIndex:
        """Build the index. Vectors with the same top-weighted term get adjacent slots, which keeps the bounds tight."""
        rows = parent_indices(vectors.lengths)
        weight_order = np.lexsort((-vectors.weights, rows))
        top_entries = weight_order[find_runs(rows)[0]]
        vector_of_slot = rows[top_entries][
            np.lexsort((-vectors.weights[top_entries], vectors.terms[top_entries]))
        ]
        slot_of_vector = np.zeros(len(vectors.lengths), np.int64)
        slot_of_vector[vector_of_slot] = np.arange(len(vector_of_slot))

        order = np.lexsort((slot_of_vector[rows], vectors.terms))
        terms = vectors.terms[order]
        slots = slot_of_vector[rows[order]]
        weights = vectors.weights[order]
        starts, lengths = find_runs(terms, slots // BLOCK_SIZE)
        n_segments = np.bincount(terms[starts], minlength=n_terms)
        return cls(
            vector_of_slot,
            places_in_block=(slots % BLOCK_SIZE).astype(np.uint8),
            weights=weights,
            first_piece=list_offsets(n_segments),
            piece_block=(slots[starts] // BLOCK_SIZE).astype(np.int32),
            piece_max=np.maximum.reduceat(weights, starts),
            piece_start=starts.astype(np.int32),
            piece_length=lengths.astype(np.uint8),
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of the `k` nearest vectors that share a term with the query.

        Blocks are scored by descending upper bound, in batches of increasing size, until no remaining block can
        reach the k-th best cosine. Ties are broken by the lower index.
        """
        n_segments = self.first_piece[terms + 1] - self.first_piece[terms]
        segments = concat_ranges(self.first_piece[terms], n_segments)
        blocks = self.piece_block[segments].astype(np.int64)
        query_weights = np.repeat(weights, n_segments)
        upper_bounds = np.bincount(
            blocks, query_weights * self.piece_max[segments]
        ).round(DECIMALS)
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        neighbours = np.empty(0, np.int64)
        cosines = np.empty(0)
        batch_size = 4
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = batch_size * 2
            batch_index = np.full(len(upper_bounds), -1)
            batch_index[batch] = np.arange(len(batch))
            selected = np.flatnonzero(batch_index[blocks] >= 0)
            hits, hit_cosines = self._score(
                segments[selected],
                query_weights[selected],
                batch,
                batch_index[blocks[selected]],
            )
            neighbours = np.append(neighbours, hits)
            cosines = np.append(cosines, hit_cosines)
            top_k = np.lexsort((neighbours, -cosines))[:k]
            neighbours = neighbours[top_k]
            cosines = cosines[top_k]
            if len(neighbours) == k:
                pending = pending[upper_bounds[pending] >= cosines[-1]]
        return neighbours, cosines

    def _score(
        self,
        segments: np.ndarray,
        query_weights: np.ndarray,
        blocks: np.ndarray,
        block_indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors in `segments` and their cosines. `block_indices` has each segment's index in `blocks`."""
        lengths = self.piece_length[segments].astype(np.int64)
        postings = concat_ranges(self.piece_start[segments], lengths)
        score_indices = (block_indices * BLOCK_SIZE).repeat(
            lengths
        ) + self.places_in_block[postings]
        scores = np.bincount(
            score_indices, self.weights[postings] * query_weights.repeat(lengths)
        )
        nonzero = np.flatnonzero(scores)
        slots = blocks[nonzero // BLOCK_SIZE] * BLOCK_SIZE + nonzero % BLOCK_SIZE
        return self.vector_of_slot[slots], scores[nonzero].round(DECIMALS)
