"""Newton's method for fitting many low-dimensional logistic regressions at once.

Features are unscaled, ranging from 0/1 flags to spend in the millions, and many are nearly collinear. L-BFGS needs
about 200 passes over the data for one such model. Newton's method is scale-invariant and needs about seven, and
each pass is shared by all arms, folds and regularisation strengths. Tasks aggregate the gradients and Hessians;
only these sums, whose size depends solely on the number of terms, are collected to the driver.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.errors import InputError
from basketlift.models import blocks
from basketlift.models.encoding import FeatureEncoding, TrainingSample

logger = logging.getLogger(__name__)

MAX_PASSES = 1000

# A Hessian with this many terms takes 8 MB, and each task emits one per fit on every pass.
MAX_TERMS = 1024

# A fit has converged when the next step's expected decrease is below this fraction of the objective. The tolerance is
# strict because one outlier client, thousands of times larger than the rest, can mimic convergence for a few passes.
TOLERANCE = 1e-13

# Maximum number of tasks whose partial sums are sent to a single task or to the driver.
FAN_IN = 32


def solve(
    rows: DataFrame,
    samples: Sequence[TrainingSample],
    fits: Sequence[tuple[int, float]],
) -> list[list[float]]:
    """Return the intercept and weights for each (sample, c), given rows of `_cell`, `_outcome` and the features."""
    term_counts = [len(sample.encoding.terms()) for sample in samples]
    if max(term_counts) > MAX_TERMS:
        raise InputError(
            f"{max(term_counts)} terms are too many for Newton's method; choose the solver 'lbfgs', "
            "or name the columns with many values as wide_categories"
        )
    states = [
        NewtonState.from_zero(sample_index, term_counts[sample_index], c)
        for sample_index, c in fits
    ]
    logger.info(
        "%d logistic fits took %d passes", len(fits), descend(rows, samples, states)
    )
    return [state.best.tolist() for state in states]


def descend(
    rows: DataFrame, samples: Sequence[TrainingSample], descents: Sequence[NewtonState]
) -> int:
    """Iterate until all fits converge and return the number of passes. `rows` has the same schema as in `solve`."""
    feature_cols = rows.columns[2:]
    string_cols = [name for name, data_type in rows.dtypes if data_type == "string"]
    categories = {
        name: sorted({v for s in samples for v in s.encoding.categories.get(name, ())})
        for name in string_cols
    }
    sample_specs = [
        (sample.cells, _to_encoding_spec(sample.encoding, feature_cols, categories))
        for sample in samples
    ]

    packed_df = rows.mapInArrow(
        partial(blocks.pack, categories=categories), blocks.BLOCK_SCHEMA
    ).persist()
    try:
        n_tasks = packed_df.rdd.getNumPartitions()
        for n_passes in range(MAX_PASSES):
            active_states = {
                index: state
                for index, state in enumerate(descents)
                if not state.converged
            }
            if not active_states:
                return n_passes
            for index, sums in _one_pass(
                packed_df, n_tasks, len(feature_cols), sample_specs, active_states
            ).items():
                descents[index].advance(sums)
    finally:
        packed_df.unpersist()
    logger.warning(
        "logistic fits stopped after %d passes without converging", MAX_PASSES
    )
    return MAX_PASSES


class NewtonState:
    """Optimiser state for one regression: the best coefficients so far and the candidate for the next pass.

    The objective is the sample's total log loss plus half the quadratic form of the `penalty` matrix.
    """

    def __init__(
        self,
        sample: int,
        start: np.ndarray,
        penalty: np.ndarray,
        tolerance: float = TOLERANCE,
    ) -> None:
        self.sample = sample
        self.converged = False
        self.best = start
        self._penalty = penalty
        self._tolerance = tolerance
        self._objective = math.inf
        self._step = np.zeros(len(start))
        self._promised_gain = math.inf

    @classmethod
    def from_zero(cls, sample: int, n_terms: int, c: float) -> NewtonState:
        """Create a zero-initialised state with a uniform L2 penalty on all coefficients except the intercept."""
        return cls(sample, np.zeros(1 + n_terms), np.diag([0.0] + [1 / c] * n_terms))

    @property
    def candidate(self) -> np.ndarray:
        return self.best + self._step

    def advance(self, sums: np.ndarray) -> None:
        """Accept the candidate and compute the next Newton step, or backtrack if the objective did not decrease."""
        if not np.isfinite(sums).all():
            raise InputError("a model input is infinite or too large to square")
        candidate = self.candidate
        n_coefs = len(self.best)
        objective = sums[0] + candidate @ self._penalty @ candidate / 2
        if objective < self._objective:
            gradient = sums[1 : 1 + n_coefs] + self._penalty @ candidate
            hessian = sums[1 + n_coefs :].reshape(n_coefs, n_coefs) + self._penalty
            # Scaling to a unit diagonal keeps the system solvable when features differ by many orders of magnitude.
            scale = 1 / np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
            step = (
                -scale
                * np.linalg.lstsq(
                    hessian * np.outer(scale, scale), gradient * scale, rcond=1e-15
                )[0]
            )
            self.best, self._objective = candidate, objective
            self._step, self._promised_gain = step, -gradient @ step / 2
        else:
            self._step, self._promised_gain = self._step / 4, self._promised_gain / 4
        self.converged = self._promised_gain < self._tolerance * self._objective


def _to_encoding_spec(
    encoding: FeatureEncoding,
    feature_cols: list[str],
    categories: Mapping[str, list[str]],
) -> list[tuple]:
    """Convert an encoding to the format expected by `blocks.encode`."""
    spec = [
        (feature_cols.index(name), fill_value, None)
        for name, fill_value in encoding.medians.items()
    ]
    for name, values in encoding.categories.items():
        to_code = categories[name].index
        spec.append(
            (
                feature_cols.index(name),
                to_code(encoding.modes[name]),
                list(map(to_code, values)),
            )
        )
    return spec


def _one_pass(
    packed: DataFrame,
    n_tasks: int,
    n_inputs: int,
    recipes: Sequence[tuple],
    descents: Mapping[int, NewtonState],
) -> dict[int, np.ndarray]:
    """Compute the loss, gradient and Hessian at each candidate, using tree aggregation across tasks."""
    candidates = defaultdict(dict)
    for index, state in descents.items():
        candidates[state.sample][index] = state.candidate
    samples = [
        (*recipes[sample_index], fits) for sample_index, fits in candidates.items()
    ]
    sums_df = packed.mapInArrow(
        partial(blocks.loss_sums, n_inputs=n_inputs, samples=samples),
        blocks.SUMS_SCHEMA,
    )
    while n_tasks > FAN_IN:
        n_tasks = math.ceil(n_tasks / FAN_IN)
        # Repartition by source partition ID rather than round-robin, so a retried task's sums go to the same partition.
        repartitioned_df = sums_df.withColumn(
            "receiver", F.spark_partition_id() % n_tasks
        ).repartitionById(n_tasks, "receiver")
        sums_df = repartitioned_df.mapInArrow(blocks.add_sums, blocks.SUMS_SCHEMA)
    return dict(blocks.unpack_arrays(blocks.add_sums(sums_df.toArrow().to_batches())))
