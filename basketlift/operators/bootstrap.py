"""Bootstrap confidence intervals for conversion rates and uplift.

With a binary outcome, a resample is fully described by its row count per arm and outcome, and those counts follow
a multinomial distribution. Spark therefore counts the rows once and the resamples are drawn from the counts. This
is equivalent to the standard bootstrap but avoids copying the table for each resample.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.functions.aggregates import (
    CONTROL,
    TREATED,
    arm_comparison_aggregates,
    value_for_arm,
)
from basketlift.operators.experiment import filter_labelled
from basketlift.operators.uplift_metrics import select_top_shares

DEFAULT_RESAMPLES = 1000
CONFIDENCE_LEVEL = 0.95


def conversion_interval(
    df: DataFrame, n_resamples: int = DEFAULT_RESAMPLES, seed: int = 0
) -> DataFrame:
    """Return `n`, `conversion_rate` and its 95% confidence interval (`ci_low`, `ci_high`) for each arm."""
    target = F.col("target")
    by_arm = filter_labelled(df).groupBy("treatment_flg")
    rates = by_arm.agg(
        F.count("*").alias("n"),
        F.avg(target).alias("conversion_rate"),
        _outcome_counts(target),
    )
    return _with_confidence_interval(rates, [1], n_resamples, seed)


def uplift_at_k_interval(
    scored_df: DataFrame,
    shares: Sequence[float],
    score_col: str = "score",
    n_resamples: int = DEFAULT_RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return `n_top`, `uplift` and its 95% confidence interval for each share `k`.

    The top-scoring rows are selected once and then resampled.
    """
    outcomes = [value_for_arm(arm, F.col("target")) for arm in (TREATED, CONTROL)]
    top_by_k = select_top_shares(scored_df, shares, score_col).groupBy("k")
    uplifts = top_by_k.agg(
        F.count("*").alias("n_top"),
        *arm_comparison_aggregates(absent_rate=0),
        _outcome_counts(*outcomes),
    )
    return _with_confidence_interval(
        uplifts.select("k", "n_top", "uplift", "outcome_counts"),
        [1, -1],
        n_resamples,
        seed,
    )


def _outcome_counts(*outcomes: Column) -> Column:
    """Count the zeros and ones in each outcome column, as a flat array of consecutive pairs."""
    return F.array(
        *(F.count_if(outcome == value) for outcome in outcomes for value in (0, 1))
    ).alias("outcome_counts")


def _with_confidence_interval(
    df: DataFrame, signs: Sequence[int], n_resamples: int, seed: int
) -> DataFrame:
    """Replace `outcome_counts` with a confidence interval for the signed sum of the outcome rates.

    An outcome with no observations has a rate of 0.
    """
    quantile_levels = [(1 - CONFIDENCE_LEVEL) / 2, (1 + CONFIDENCE_LEVEL) / 2]

    def compute_bounds(counts: np.ndarray) -> np.ndarray:
        sample_size = counts.sum()
        draws = np.random.default_rng(seed).multinomial(
            sample_size, counts / max(sample_size, 1), n_resamples
        )
        negatives = draws[:, 0::2]
        positives = draws[:, 1::2]
        return np.quantile(
            (positives / np.maximum(negatives + positives, 1)) @ np.array(signs),
            quantile_levels,
        )

    @F.pandas_udf("ci_low double, ci_high double")
    def interval_udf(counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [compute_bounds(row) for row in counts], columns=["ci_low", "ci_high"]
        )

    return (
        df.withColumn("ends", interval_udf("outcome_counts"))
        .select("*", "ends.*")
        .drop("outcome_counts", "ends")
    )
