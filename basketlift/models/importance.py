"""Feature importance for uplift models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlift.functions.columns import or_zero, sql_double
from basketlift.functions.frames import pad_missing_features
from basketlift.models.encoding import FeatureEncoding, fit_encodings
from basketlift.models.logistic import ResponseModel, sigmoid
from basketlift.models.uplift import UpliftModel


def compute_feature_importance(model: UpliftModel, clients: DataFrame) -> DataFrame:
    """Return the `importance` (mean absolute shift), `mean_shift` and `rank` of each `feature`.

    A client's shift is its score minus the score it would get with only that feature set to its baseline, the
    median or mode over `clients`. Features contribute additively to the log-odds, so each client is scored once
    regardless of the number of features.
    """
    single_group_df = clients.withColumn("_everybody", F.lit(True))
    encoding = fit_encodings(single_group_df, ["_everybody"], model.features).get(
        (True,), FeatureEncoding()
    )
    baselines = encoding.medians | encoding.modes
    arms = {"treated": model.treated, "control": model.control}

    log_odds_df = clients.select(
        *(arm_model.log_odds().alias(arm) for arm, arm_model in arms.items()),
        *(
            _log_odds_contributions(arm_model, model.features, baselines).alias(
                f"{arm}_excess"
            )
            for arm, arm_model in arms.items()
        ),
    )
    per_feature_df = log_odds_df.withColumn("feature", F.lit(model.features)).select(
        *arms, F.inline(F.arrays_zip("feature", "treated_excess", "control_excess"))
    )
    treated_shift, control_shift = (
        sigmoid(F.col(arm)) - sigmoid(F.col(arm) - F.col(f"{arm}_excess"))
        for arm in arms
    )
    shifts_df = pad_missing_features(
        per_feature_df.select(
            "feature", (treated_shift - control_shift).alias("shift")
        ),
        model.features,
    )
    importance_df = shifts_df.groupBy("feature").agg(
        or_zero(F.avg(F.abs("shift"))).alias("importance"),
        or_zero(F.avg("shift")).alias("mean_shift"),
    )
    return importance_df.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
    )


def _log_odds_contributions(
    model: ResponseModel, features: list[str], baselines: dict[str, float | str]
) -> Column:
    """Return an array of each feature's contribution to the log-odds, relative to its baseline value."""
    encoding = model.encoding
    contributions = dict(zip(encoding.inputs, encoding.contributions(model.weights)))

    def build_delta_sql(name: str) -> str:
        if name not in contributions or name not in baselines:
            return "0D"
        if name in encoding.medians:
            return f"{contributions[name]} - {sql_double(model.weights[name] * baselines[name])}"
        return f"{contributions[name]} - {sql_double(model.weights.get(f'{name}={baselines[name]}', 0))}"

    return F.expr(f"array({', '.join(map(build_delta_sql, features))})")
