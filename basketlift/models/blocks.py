"""Executor-side NumPy routines for logistic regression, operating on one block of rows at a time.

A block holds rows from one cell, such as an arm or one of its folds, before imputation or one-hot encoding: the
outcome, the numeric inputs and the category indices, with NaN for missing values. Each training sample that includes
the cell applies its own encoding to the same block, so rows are stored only once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

BLOCK_SCHEMA = "cell int, block binary"
SUMS_SCHEMA = "fit int, sums binary"
VALUES_PER_BLOCK = 1 << 19

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack(
    batches: Iterable[pa.RecordBatch], categories: Mapping[str, Sequence[str]]
) -> Iterator[pa.RecordBatch]:
    """Pack rows of `_cell`, `_outcome` and the inputs into column-major blocks."""
    for batch in batches:
        for cell in pc.unique(batch["_cell"]).to_pylist():
            rows = batch.filter(pc.equal(batch["_cell"], cell))
            columns = [
                (
                    pc.index_in(rows[name], pa.array(categories[name], pa.string()))
                    if name in categories
                    else rows[name]
                )
                for name in rows.schema.names[1:]
            ]
            matrix = np.array(
                [values.to_numpy(zero_copy_only=False) for values in columns], float
            )
            for block in np.array_split(
                matrix, 1 + matrix.size // VALUES_PER_BLOCK, axis=1
            ):
                yield _pack_arrays("cell", "block", {cell: block})


def encode(
    block: np.ndarray, n_inputs: int, encoding_spec: Sequence[tuple]
) -> Iterator[np.ndarray]:
    """Yield a block's design matrix in chunks, with the intercept as the first column.

    Each `encoding_spec` entry holds an input's position, its fill value and, if categorical, the codes to one-hot
    encode. Rows with outcome 0 are negated, so a row times the coefficients is the log-odds of its observed outcome.
    """
    columns = block.reshape(1 + n_inputs, -1)
    n_terms = sum(1 if codes is None else len(codes) for _, _, codes in encoding_spec)
    for outcome, *inputs in np.array_split(
        columns, 1 + columns.shape[1] * n_terms // VALUES_PER_BLOCK, axis=1
    ):
        terms = [np.ones(len(outcome))]
        for position, fill_value, codes in encoding_spec:
            imputed = np.where(np.isnan(inputs[position]), fill_value, inputs[position])
            terms.append(imputed if codes is None else np.equal.outer(codes, imputed))
        yield (np.vstack(terms) * (2 * outcome - 1)).T


def loss_sums(
    batches: Iterable[pa.RecordBatch],
    n_inputs: int,
    samples: Sequence[tuple[set, list, Mapping[int, np.ndarray]]],
) -> Iterator[pa.RecordBatch]:
    """Sum the log loss, gradient and Hessian per fit. Each sample is (cells, encoding spec, coefficients by fit)."""
    totals: dict[int, np.ndarray] = {}
    for cell, raw_block in unpack_arrays(batches):
        for _, encoding_spec, candidates in (
            sample for sample in samples if cell in sample[0]
        ):
            for design in encode(raw_block, n_inputs, encoding_spec):
                for fit_id, coefficients in candidates.items():
                    totals[fit_id] = totals.get(fit_id, 0) + _compute_block_sums(
                        design, coefficients
                    )
    yield _pack_arrays("fit", "sums", totals)


def add_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the partial sums from multiple tasks, per fit."""
    totals: dict[int, np.ndarray] = {}
    for fit_id, sums in unpack_arrays(batches):
        totals[fit_id] = totals.get(fit_id, 0) + sums
    yield _pack_arrays("fit", "sums", totals)


def unpack_arrays(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Deserialize batches of blocks or sums into (key, float64 array) pairs."""
    for batch in batches:
        for key, payload in zip(batch.column(0).to_pylist(), batch.column(1)):
            yield key, np.frombuffer(payload.as_buffer())


def _compute_block_sums(design: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    margin = design @ coefficients
    loss = np.logaddexp(0, -margin)
    p_correct = np.exp(-loss)
    p_incorrect = np.exp(-np.logaddexp(0, margin))
    weighted = design * np.sqrt(p_correct * p_incorrect)[:, None]
    return np.concatenate(
        [[loss.sum()], -p_incorrect @ design, (weighted.T @ weighted).ravel()]
    )


def _pack_arrays(
    key_col: str, value_col: str, arrays: Mapping[int, np.ndarray]
) -> pa.RecordBatch:
    payloads = pa.array([array.tobytes() for array in arrays.values()], pa.binary())
    return pa.record_batch(
        {key_col: pa.array(list(arrays), pa.int32()), value_col: payloads}
    )
