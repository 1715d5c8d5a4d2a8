"""Propensity scores (probability of treatment). In a properly randomised experiment they are nearly constant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.functions.aggregates import (
    CONTROL,
    TREATED,
    arm_comparison_aggregates,
    value_for_arm,
)
from basketlift.models.logistic import fit_response_models
from basketlift.sources.scratch import materialize

# Clip propensities this far from 0 and 1, which caps each client's weight at 100.
PROPENSITY_MARGIN = 0.01


def estimate_propensity(
    clients: DataFrame,
    feature_cols: Sequence[str],
    c: float = 1.0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Estimate `propensity` for each client with a known arm, by logistic regression on numeric features (null as 0).

    If only one arm is present, no model is fitted and the propensity equals the treatment flag. Columns listed in
    `keep` are passed through to the output.
    """
    assigned_df = clients.dropna(subset="treatment_flg").fillna(0, list(feature_cols))
    train_df = materialize(assigned_df.withColumn("whole_experiment", F.lit(True)))
    min_flag, max_flag = train_df.agg(
        F.min("treatment_flg"), F.max("treatment_flg")
    ).first()
    if min_flag == max_flag:
        propensity = F.col("treatment_flg").cast("double")
    else:
        models = fit_response_models(
            train_df,
            "treatment_flg",
            feature_cols,
            ["whole_experiment"],
            [(True,)],
            [c],
            feature_cols,
        )
        propensity = models[(True,)][c].probability()
    return train_df.select(
        "client_id", "treatment_flg", *keep, propensity.alias("propensity")
    )


def estimate_ipw_uplift(
    clients: DataFrame, feature_cols: Sequence[str], c: float = 1.0
) -> DataFrame:
    """Return one row with the observed uplift and the inverse propensity weighted (IPW) arm rates and uplift.

    Each client is weighted by the inverse probability of its assigned arm, which balances both arms to the overall
    distribution of `feature_cols`. Clients with a null target are used to fit the propensity model but are excluded
    from both rates.
    """
    scored_df = estimate_propensity(clients, feature_cols, c, keep=["target"]).dropna(
        subset="target"
    )
    clipped = F.least(
        F.greatest("propensity", F.lit(PROPENSITY_MARGIN)), F.lit(1 - PROPENSITY_MARGIN)
    )
    treated_rate, control_rate = (
        F.sum(value_for_arm(arm, F.col("target") / probability))
        / F.sum(value_for_arm(arm, 1 / probability))
        for arm, probability in ((TREATED, clipped), (CONTROL, 1 - clipped))
    )
    ipw_metrics = {
        "adjusted_rate_treated": treated_rate,
        "adjusted_rate_control": control_rate,
    }
    ipw_metrics["adjusted_uplift"] = treated_rate - control_rate
    metrics_df = scored_df.agg(
        *arm_comparison_aggregates(),
        *(metric.alias(name) for name, metric in ipw_metrics.items()),
    )
    return metrics_df.select(
        "n_treated", "n_control", F.col("uplift").alias("observed_uplift"), *ipw_metrics
    )
