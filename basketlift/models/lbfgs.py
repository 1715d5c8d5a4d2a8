"""MLlib logistic regression (L-BFGS) on sparse vectors, for models whose Hessian is too large to fit in memory."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.models.encoding import FeatureEncoding, TrainingSample
from basketlift.session import run_concurrently

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 1000
TOLERANCE = 1e-12


def solve(
    rows: DataFrame,
    samples: Sequence[TrainingSample],
    fits: Sequence[tuple[int, float]],
) -> list[list[float]]:
    """Fit the intercept and weights for each (sample index, c) pair on rows of `_cell`, `_outcome` and the inputs."""
    sample_dfs = [rows.filter(F.col("_cell").isin(sample.cells)) for sample in samples]
    return run_concurrently(
        rows.sparkSession,
        [partial(_fit, sample_dfs[i], samples[i].encoding, c) for i, c in fits],
    )


def _fit(rows: DataFrame, encoding: FeatureEncoding, c: float) -> list[float]:
    aliases = {name: f"input_{index}" for index, name in enumerate(encoding.inputs)}
    imputed_df = rows.selectExpr(
        "_outcome AS label",
        *(f"{encoding.filled(name)} AS {aliases[name]}" for name in aliases),
    )
    stages = []
    feature_cols = [aliases[name] for name in encoding.medians]
    for name, values in encoding.categories.items():
        input_col = aliases[name]
        index_col = f"{aliases[name]}_position"
        one_hot_col = f"{aliases[name]}_indicators"
        stages.append(StringIndexerModel.from_labels(values, input_col, index_col))
        stages.append(
            OneHotEncoder(inputCol=index_col, outputCol=one_hot_col, dropLast=False)
        )
        feature_cols.append(one_hot_col)
    # MLlib regularises the mean loss rather than the sum, and by default penalises standardised coefficients.
    regression = LogisticRegression(
        regParam=1 / (c * imputed_df.count()),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    pipeline = Pipeline(
        stages=[
            *stages,
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            regression,
        ]
    )
    model = pipeline.fit(imputed_df).stages[-1]
    if model.summary.totalIterations >= MAX_ITERATIONS:
        logger.warning(
            "a logistic fit stopped after %d iterations without converging",
            MAX_ITERATIONS,
        )
    return [model.intercept, *model.coefficients.toArray().tolist()]
