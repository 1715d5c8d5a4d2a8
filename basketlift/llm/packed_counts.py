"""Aggregate counts for keys too numerous to shuffle as one row each, such as all bigrams in a corpus.

Each task emits one row per partition, holding its sorted, delta-encoded keys and their counts in the narrowest integer
type that fits. Each partition aggregates its rows incrementally, so it holds little more than its distinct keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketlift.llm.arrays import find_runs

PACKED_SCHEMA = "part int, gaps binary, counts binary"
# A partition merges its buffer once the number of new counts exceeds both this limit and the number already merged.
COUNTS_PER_BATCH = 1 << 21


def encode_unsigned(values: np.ndarray) -> bytes:
    """Encode non-negative integers as bytes, prefixed with a one-byte header giving the item size."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    return bytes([downcast.itemsize]) + downcast.tobytes()


def from_bytes(encoded: pa.BinaryScalar) -> np.ndarray:
    """Decode the output of `encode_unsigned`."""
    buffer = encoded.as_buffer()
    return np.frombuffer(buffer, f"u{buffer[0]}", offset=1).astype(np.int64)


def pack_counts(
    keys: np.ndarray, counts: np.ndarray, partition_ids: np.ndarray
) -> pa.RecordBatch:
    """Pack keys and counts into one row per target partition. `keys` must be sorted in ascending order."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    starts, _ = find_runs(partition_ids[order])
    index_groups = np.split(order, starts)[1:]
    return pa.record_batch(
        {
            "part": partition_ids[order[starts]].astype(np.int32),
            "gaps": pa.array(
                [
                    encode_unsigned(np.diff(keys[indices], prepend=0))
                    for indices in index_groups
                ],
                pa.binary(),
            ),
            "counts": pa.array(
                [encode_unsigned(counts[indices]) for indices in index_groups],
                pa.binary(),
            ),
        }
    )


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the total count for each."""
    order = np.argsort(keys)
    starts, _ = find_runs(keys := keys[order])
    return keys[starts], np.add.reduceat(counts[order], starts)


def apply_to_totals(
    packed: DataFrame,
    n_partitions: int,
    func: Callable[[int, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call `func` with each partition's id, its distinct keys in ascending order, and their total counts."""

    def merge_counts(pending: list[np.ndarray]) -> np.ndarray:
        return np.array(sum_by_key(*np.hstack(pending)))

    def aggregate_partitions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for partition_id, partition_rows in groupby(rows, lambda row: row[0].as_py()):
            pending, n_new = [], 0
            for _, key_deltas, counts in partition_rows:
                pending.append(
                    np.array([from_bytes(key_deltas).cumsum(), from_bytes(counts)])
                )
                if (n_new := n_new + pending[-1].shape[1]) > max(
                    COUNTS_PER_BATCH, pending[0].shape[1]
                ):
                    pending, n_new = [merge_counts(pending)], 0
            yield func(partition_id, *merge_counts(pending))

    return (
        packed.repartitionById(n_partitions, "part")
        .sortWithinPartitions("part")
        .mapInArrow(aggregate_partitions, schema)
    )
