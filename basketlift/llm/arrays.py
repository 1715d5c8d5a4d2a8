"""NumPy and Arrow helpers for ragged arrays, represented as a flat array of values plus list lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def list_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1`."""
    offsets = list_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run in which all keys are constant."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts, lengths = find_runs(sorted_values)
    return sorted_values[starts], lengths


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in an ascending array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    positions = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[positions] == targets, positions, -1)


def slice_by_weight(weights: np.ndarray, capacity: int) -> Iterator[slice]:
    """Yield consecutive slices covering all items; each may exceed `capacity` by less than its last item's weight."""
    for start, length in zip(*find_runs(list_offsets(weights)[:-1] // capacity)):
        yield slice(int(start), int(start + length))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer in which every input bit affects every output bit."""
    # The shifts and multipliers come from the SplitMix64 generator.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_contiguous_array(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a column as a single array, combining its chunks if needed."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(pa.array(list_offsets(lengths), pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and list lengths of a numeric list column, treating nulls as empty lists."""
    lists = to_contiguous_array(lists)
    return lists.flatten().to_numpy(), pc.list_value_length(lists).fill_null(
        0
    ).to_numpy().astype(np.int64)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
