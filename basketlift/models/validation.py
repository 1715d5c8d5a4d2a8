"""Cross-validation and holdout evaluation of the response models."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.errors import InputError
from basketlift.functions.aggregates import CONTROL, TREATED
from basketlift.functions.frames import broadcast_if_small, collect_small, union_all
from basketlift.models.logistic import ResponseModel, fit_response_models
from basketlift.models.uplift import UpliftModel, get_training_rows
from basketlift.operators.feature_store import get_feature_columns
from basketlift.operators.profiling import missing_report
from basketlift.operators.ranking import decile, rank_by_score
from basketlift.operators.uplift_metrics import LABELLED_CLIENT_COLUMNS, ranking_quality
from basketlift.sources.scratch import materialize

ARMS = (CONTROL, TREATED)
PENALTY_GRID = (0.001, 0.01, 0.1, 1.0)

# One in this many clients is assigned to the holdout set used for model comparison.
HOLDOUT_MODULUS = 5

# Clip probabilities this far from 0 and 1, so that a confident misprediction cannot make the log loss infinite.
PROBABILITY_EPSILON = 1e-15


def out_of_fold_scores(
    feature_store: DataFrame,
    n_folds: int = 5,
    c: float = 1.0,
    solver: str = "newton",
    stored: bool = False,
) -> DataFrame:
    """Return each training client's `fold` and its out-of-fold `p_treated`, `p_control` and `uplift_score`.

    Folds are assigned by hashing the client ID, so they are deterministic across runs.
    """
    if n_folds < 2:
        raise InputError(f"cross-validation needs at least two folds, not {n_folds}")
    train_df = get_training_rows(feature_store, stored)
    feature_cols = get_feature_columns(train_df)
    folds = range(n_folds)
    group_cols = ["treatment_flg", "left_out_fold"]
    folds_df = train_df.withColumn(
        "left_out_fold", F.pmod(F.xxhash64("client_id"), n_folds).cast("int")
    )
    models = fit_response_models(
        folds_df,
        "target",
        feature_cols,
        group_cols,
        product(ARMS, folds),
        [c],
        _get_non_null_columns(train_df),
        solver,
        n_folds,
    )

    def score_fold(fold: int) -> DataFrame:
        model = UpliftModel.of(models[TREATED, fold][c], models[CONTROL, fold][c])
        scored_df = model.transform(folds_df.filter(F.col("left_out_fold") == fold))
        return scored_df.select(
            *LABELLED_CLIENT_COLUMNS,
            F.lit(fold).alias("fold"),
            "p_treated",
            "p_control",
            "uplift_score",
        )

    return materialize(union_all(map(score_fold, folds)))


def with_fold_quality(scores: DataFrame) -> DataFrame:
    """Join each fold's ranking metrics, `uplift_at_30` and `auuc`, to the out-of-fold scores."""
    metrics_df = ranking_quality(scores, "uplift_score", by=["fold"])
    joined_df = scores.join(broadcast_if_small(metrics_df), "fold")
    return joined_df.select(
        *LABELLED_CLIENT_COLUMNS, "fold", "uplift_score", "uplift_at_30", "auuc"
    )


def with_calibration(scores: DataFrame) -> DataFrame:
    """Return each client's out-of-fold `probability` for its own arm, its within-arm `decile` and calibration metrics.

    The per-decile metrics are `n_clients`, `mean_probability`, `conversion_rate` and their difference, `gap`.
    """
    arm_probability = F.when(
        F.col("treatment_flg") == TREATED, F.col("p_treated")
    ).otherwise(F.col("p_control"))
    predictions_df = scores.select(
        *LABELLED_CLIENT_COLUMNS, "fold", arm_probability.alias("probability")
    )
    ranked_df = rank_by_score(
        predictions_df, "probability", by=["treatment_flg"]
    ).withColumn("decile", decile())
    decile_stats_df = ranked_df.groupBy("treatment_flg", "decile").agg(
        F.count("*").alias("n_clients"),
        F.avg("probability").alias("mean_probability"),
        F.avg("target").alias("conversion_rate"),
        (F.avg("probability") - F.avg("target")).alias("gap"),
    )
    joined_df = ranked_df.join(
        broadcast_if_small(decile_stats_df), ["treatment_flg", "decile"]
    )
    return joined_df.select(*predictions_df.columns, *decile_stats_df.columns[1:])


def is_held_out() -> Column:
    """Return whether a client is in the holdout set, using a CRC32 of its ID so the split is stable across jobs and runs."""
    return (
        F.crc32(F.col("client_id").cast("string").cast("binary")) % HOLDOUT_MODULUS == 0
    )


def tune_regularization(
    feature_store: DataFrame,
    c_values: Sequence[float] = PENALTY_GRID,
    solver: str = "newton",
    stored: bool = False,
) -> DataFrame:
    """Return the mean holdout log loss per arm and inverse regularisation strength `c`, with a `chosen` flag.

    The lowest loss is chosen. On a tie, or if the holdout set is empty, the strongest regularisation is chosen.
    """
    train_df = get_training_rows(feature_store, stored)
    c_values = sorted({float(c) for c in c_values})
    is_holdout = is_held_out()
    feature_cols = get_feature_columns(train_df)
    samples = [(arm,) for arm in ARMS]
    models = fit_response_models(
        train_df.filter(~is_holdout),
        "target",
        feature_cols,
        ["treatment_flg"],
        samples,
        c_values,
        _get_non_null_columns(train_df),
        solver,
    )

    def evaluate_arm(arm: int) -> DataFrame:
        models_by_c = models[(arm,)]
        losses = F.array(
            *(
                F.struct(F.avg(_log_loss(model)).alias("loss"), F.lit(c).alias("c"))
                for c, model in models_by_c.items()
            )
        )
        holdout_df = train_df.filter(is_holdout & (F.col("treatment_flg") == arm))
        metrics_df = holdout_df.agg(
            F.count("*").alias("n_holdout"), losses.alias("results")
        )
        return metrics_df.select("*", F.inline("results")).select(
            F.lit(arm).alias("treatment_flg"),
            "c",
            F.lit(models_by_c[c_values[0]].n_rows).cast("long").alias("n_fit"),
            "n_holdout",
            F.col("loss").alias("holdout_log_loss"),
            (F.col("c") == F.array_min("results")["c"]).alias("chosen"),
        )

    return union_all(map(evaluate_arm, ARMS))


def _log_loss(model: ResponseModel) -> Column:
    """Return the per-row log loss: the negative log of the predicted probability of the true label."""
    clipped = F.least(
        F.greatest(model.probability(), F.lit(PROBABILITY_EPSILON)),
        F.lit(1 - PROBABILITY_EPSILON),
    )
    return -F.log(F.abs(1 - F.col("target") - clipped))


def _get_non_null_columns(train_df: DataFrame) -> list[str]:
    """Return the columns with no missing values. Models that only score this DataFrame need not impute them."""
    return [
        row.feature
        for row in collect_small(
            missing_report(train_df).filter("missing = 0"), "columns"
        )
    ]
