"""L2-regularised logistic regression response models, fitted on several samples of one DataFrame at once.

Each fit minimises its sample's total log loss plus the sum of squared weights divided by 2c. The intercept is not
regularised and features are not scaled, so each weight is in the original units of its feature.

The caller selects the solver; it is never switched based on the data. 'newton' is much faster and supports up
to about 1,000 terms. 'lbfgs' uses MLlib and supports up to 100,000. Categorical features of arbitrary cardinality
are fitted by `category_weights`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.errors import InputError, UnusableArmError
from basketlift.functions.columns import column, quote_identifier, sql_double
from basketlift.functions.frames import collect_small, numeric_columns
from basketlift.models import lbfgs, newton
from basketlift.models.encoding import FeatureEncoding, TrainingSample, fit_encodings
from basketlift.session import run_concurrently

SOLVERS = {"newton": newton, "lbfgs": lbfgs}


@dataclass(frozen=True)
class ResponseModel:
    """A logistic regression model and its feature encoding; `weights` has one entry per encoded term."""

    encoding: FeatureEncoding
    intercept: float
    weights: dict[str, float]
    n_rows: int = 0

    @classmethod
    def from_coefficients(
        cls, intercept: float, weights: Mapping[str, float]
    ) -> ResponseModel:
        """Build a model from externally fitted coefficients. Features are numeric, with nulls imputed as 0."""
        return cls(
            FeatureEncoding(medians=dict.fromkeys(weights, 0.0)),
            intercept,
            dict(weights),
        )

    def log_odds(self) -> Column:
        """Return the log-odds of the positive class as a native Spark expression."""
        return F.expr(
            _build_balanced_sum(
                [sql_double(self.intercept), *self.encoding.contributions(self.weights)]
            )
        )

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        return sigmoid(self.log_odds())


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def fit_response_models(
    df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    group_cols: Sequence[str],
    samples: Iterable[tuple],
    c_values: Sequence[float] = (1.0,),
    non_null_cols: Sequence[str] = (),
    solver: str = "newton",
    n_folds: int | None = None,
) -> dict[tuple, dict[float, ResponseModel]]:
    """Fit one model per sample and inverse regularisation strength c. Each sample is a tuple of `group_cols` values.

    With `n_folds`, the last group column is a zero-based fold index, and each sample trains on all other folds.

    `df` is scanned several times, so it should be read from storage or checkpointed. Raises `UnusableArmError`
    unless every sample contains both labels, 0 and 1, and no others.
    """
    if not all(c > 0 for c in c_values):
        raise InputError(
            f"the inverse penalty strength c must be positive, not {min(c_values)}"
        )
    if solver not in SOLVERS:
        raise InputError(
            f"there is no solver {solver!r}; the solvers are {', '.join(SOLVERS)}"
        )
    samples = list(samples)
    samples_df, sample_cells = df, [[sample] for sample in samples]
    if n_folds is not None:
        # The exploded rows only feed count aggregations; the solver receives each row once.
        samples_df = df.withColumn(
            group_cols[-1],
            F.explode(
                F.array_remove(F.lit(list(range(n_folds))), F.col(group_cols[-1]))
            ),
        )
        sample_cells = [
            [(*key, fold) for fold in range(n_folds) if fold != holdout_fold]
            for *key, holdout_fold in samples
        ]
    sample_sizes, encoding_by_sample = run_concurrently(
        df.sparkSession,
        [
            lambda: validate_sample_sizes(samples_df, label_col, group_cols, samples),
            lambda: fit_encodings(samples_df, group_cols, feature_cols, non_null_cols),
        ],
    )
    encodings = [encoding_by_sample[sample] for sample in samples]
    cells = sorted({cell for keys in sample_cells for cell in keys})
    terms = [list(encoding.terms()) for encoding in encodings]
    fits = [(index, c) for index in range(len(samples)) for c in c_values]
    training_samples = [
        TrainingSample(set(map(cells.index, keys)), encoding)
        for keys, encoding in zip(sample_cells, encodings)
    ]
    solutions = SOLVERS[solver].solve(
        prepare_solver_input(
            df, label_col, feature_cols, _cell_index(group_cols, cells)
        ),
        training_samples,
        fits,
    )

    models: dict[tuple, dict[float, ResponseModel]] = {sample: {} for sample in samples}
    for (index, c), (intercept, *weights) in zip(fits, solutions):
        sample, named_weights = samples[index], dict(
            zip(terms[index], weights, strict=True)
        )
        models[sample][c] = ResponseModel(
            encodings[index], intercept, named_weights, sample_sizes[sample]
        )
    return models


def validate_sample_sizes(
    df: DataFrame, label_col: str, group_cols: Sequence[str], samples: Sequence[tuple]
) -> dict[tuple, int]:
    """Return each sample's row count. Raises `UnusableArmError` unless it has both labels, 0 and 1, and no others."""
    counts_df = df.groupBy(*group_cols).agg(
        F.count("*"), *(F.count_if(column(label_col) == value) for value in (0, 1))
    )
    counts = {
        tuple(key): (size, n_negative, n_positive)
        for *key, size, n_negative, n_positive in collect_small(counts_df, "samples")
    }
    for sample in samples:
        size, n_negative, n_positive = counts.get(sample, (0, 0, 0))
        if not (n_negative and n_positive and n_negative + n_positive == size):
            raise UnusableArmError(
                f"cannot fit a model for {dict(zip(group_cols, sample))}: it needs rows with {label_col} 0 and 1 and no others, "
                f"but has {n_negative} with 0, {n_positive} with 1 and {size - n_negative - n_positive} others"
            )
    return {sample: counts[sample][0] for sample in samples}


def prepare_solver_input(
    df: DataFrame, label_col: str, feature_cols: Sequence[str], cell_index: Column
) -> DataFrame:
    """Select `_cell`, `_outcome` and the features cast to double or string. Drop rows with a negative cell index."""
    numeric_cols = numeric_columns(df)
    cast_exprs = [
        f"{'double' if name in numeric_cols else 'string'}({quote_identifier(name)}) AS {quote_identifier(name)}"
        for name in feature_cols
    ]
    filtered_df = df.withColumn("_cell", cell_index).filter("_cell >= 0")
    return filtered_df.selectExpr(
        "_cell", f"int({quote_identifier(label_col)}) AS _outcome", *cast_exprs
    )


def _cell_index(group_cols: Sequence[str], cells: Sequence[tuple]) -> Column:
    """Return the index of a row's group key in `cells`, or -1 if it is not found."""
    keys = F.array(
        *(
            F.struct(
                *(F.lit(value).alias(name) for name, value in zip(group_cols, cell))
            )
            for cell in cells
        )
    )
    return F.array_position(keys, F.struct(*group_cols)) - 1


def _build_balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree; a flat chain of hundreds of additions would overflow the analyser's stack."""
    if len(terms) == 1:
        return f"({terms[0]})"
    return f"({_build_balanced_sum(terms[: len(terms) // 2])} + {_build_balanced_sum(terms[len(terms) // 2 :])})"
