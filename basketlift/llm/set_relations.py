"""Task-local index-level and answer-level skipping for an exact Jaccard similarity join.

Both are from Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join" (2017).
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from basketlift.llm.arrays import (
    find_sorted,
    parent_indices,
    concat_ranges,
    find_runs,
    tally,
)

TOKENS_PER_PRODUCT = 2048


class DeltaEncodedSets(NamedTuple):
    """Highly similar sets, stored as the tokens of one base set (`leader`) plus each set's delta from it.

    Set `i` has `lengths[i]` tokens in `changes`. The matching entry in `signs` is 1 if added and -1 if removed.
    """

    leader: np.ndarray
    changes: np.ndarray
    signs: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, lengths: np.ndarray) -> DeltaEncodedSets:
        """Delta-encode concatenated sets against the smallest, so that no delta exceeds twice the size of its set."""
        rows = parent_indices(lengths)
        base = np.sort(tokens[rows == lengths.argmin()])
        base_idx = find_sorted(base, tokens)
        is_missing = np.ones((len(lengths), len(base)), bool)
        is_missing[rows[base_idx >= 0], base_idx[base_idx >= 0]] = False
        missing_rows, missing_idx = np.nonzero(is_missing)
        changed_rows = np.append(rows[base_idx < 0], missing_rows)
        changes = np.append(tokens[base_idx < 0], base[missing_idx])
        signs = np.repeat(
            np.array([1, -1], np.int8),
            [len(changes) - len(missing_idx), len(missing_idx)],
        )
        order = np.argsort(changed_rows, kind="stable")
        return cls(
            base,
            changes[order],
            signs[order],
            np.bincount(changed_rows, minlength=len(lengths)),
        )

    def gains(self, tokens: np.ndarray) -> np.ndarray:
        """Return each set's overlap with the sorted `tokens`, minus the base set's overlap with them."""
        return np.bincount(
            parent_indices(self.lengths),
            self.signs * (find_sorted(tokens, self.changes) >= 0),
            len(self.lengths),
        )

    def change_matrix(self, tokens: np.ndarray) -> np.ndarray:
        """Return a set-by-token matrix of delta signs for the sorted `tokens`, with 0 where a token is unchanged."""
        columns = find_sorted(tokens, self.changes)
        matrix = np.zeros((len(self.lengths), len(tokens)), np.float32)
        matrix[parent_indices(self.lengths)[columns >= 0], columns[columns >= 0]] = (
            self.signs[columns >= 0]
        )
        return matrix


def probe_lists(
    list_ids: np.ndarray, sizes: np.ndarray, positions: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate pairs of entries from the same posting list that pass the length and position filters.

    The filters assume that the list's token is the pair's first common token. Each entry has a list ID, the size of
    its set, and the position of the list's token in that set. Lists are split into blocks by set size, each sorted by
    position. An entry probes only blocks of a compatible size, and stops at the first position that fails the filter,
    since all later positions fail too.
    """
    overlap_num = threshold.numerator
    overlap_denom = threshold.numerator + threshold.denominator
    order = np.lexsort((positions, sizes, list_ids))
    list_ids = list_ids[order]
    sizes = sizes[order]
    positions = positions[order]
    block_starts, block_lengths = find_runs(list_ids, sizes)
    block_keys = list_ids[block_starts] << 32 | sizes[block_starts]
    entry_keys = parent_indices(block_lengths) << 32 | positions

    min_sizes = -(-sizes * threshold.numerator // threshold.denominator)
    max_sizes = np.clip(
        (sizes - positions) * overlap_denom // overlap_num - sizes, 0, sizes
    )
    first_block = np.searchsorted(block_keys, list_ids << 32 | min_sizes)
    n_blocks = np.maximum(
        np.searchsorted(block_keys, list_ids << 32 | max_sizes, "right") - first_block,
        0,
    )
    probes = parent_indices(n_blocks)
    blocks = concat_ranges(first_block, n_blocks)

    other_sizes = sizes[block_starts[blocks]]
    min_overlap = -(-(sizes[probes] + other_sizes) * overlap_num // overlap_denom)
    n_candidates = (
        np.searchsorted(entry_keys, blocks << 32 | other_sizes - min_overlap, "right")
        - block_starts[blocks]
    )
    return (
        order[np.repeat(probes, n_candidates)],
        order[concat_ranges(block_starts[blocks], n_candidates)],
    )


def derive_overlaps(left: DeltaEncodedSets, right: DeltaEncodedSets) -> np.ndarray:
    """Return the matrix of intersection sizes between each set in `left` and each set in `right`.

    Only the two base sets are intersected in full. The left base set's other overlaps are derived from the right
    deltas. Each left set then starts from those overlaps and adjusts them for the few tokens it adds or removes.
    """
    base_overlaps = np.count_nonzero(
        find_sorted(left.leader, right.leader) >= 0
    ) + right.gains(left.leader)
    overlaps = np.add.outer(
        left.gains(right.leader).astype(np.int32), base_overlaps.astype(np.int32)
    )
    left_changes = tally(left.changes)[0]
    changed_in_both = left_changes[
        find_sorted(np.sort(right.changes), left_changes) >= 0
    ]
    for start in range(0, len(changed_in_both), TOKENS_PER_PRODUCT):
        tokens = changed_in_both[start : start + TOKENS_PER_PRODUCT]
        overlaps += (left.change_matrix(tokens) @ right.change_matrix(tokens).T).astype(
            np.int32
        )
    return overlaps
