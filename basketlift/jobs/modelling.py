"""Train, evaluate and apply the uplift model on stored features."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.functions.frames import require_columns
from basketlift.jobs.features import read_features
from basketlift.models.importance import compute_feature_importance
from basketlift.models.saved import AnyUpliftModel, load_model
from basketlift.models.uplift import UpliftModel
from basketlift.models.validation import (
    out_of_fold_scores,
    tune_regularization,
    with_calibration,
    with_fold_quality,
)
from basketlift.models.wide import WideUpliftModel
from basketlift.operators.feature_store import TEST, TRAIN, get_feature_columns
from basketlift.operators.uplift_metrics import (
    LABELLED_CLIENT_COLUMNS,
    DEFAULT_TOP_SHARE,
    ranking_quality,
    select_top_audience,
)
from basketlift.session import run_concurrently
from basketlift.settings import DEFAULT_SETTINGS, Settings
from basketlift.sources.files import join_path
from basketlift.sources.scratch import materialize
from basketlift.sources.sinks import (
    publish_reports,
    read_written_csv,
    write_csv,
    write_report,
)

logger = logging.getLogger(__name__)

MODELS = "models"
METRICS = "in_sample_metrics"
SUBMISSION = "submission"
AUDIENCE = "audience"


class TrainingResult(NamedTuple):
    """Outputs of a training run. `train_scores` includes the in-sample `uplift_at_30` and `auuc` on every row."""

    model: AnyUpliftModel
    train_scores: DataFrame
    submission: DataFrame


def train_and_score(
    spark: SparkSession,
    feature_dir: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    c: float = 1.0,
) -> TrainingResult:
    """Fit and save a model per arm on `train_features`, compute in-sample metrics, and score `test_features`.

    In-sample metrics are optimistic; use `validate_model` for an out-of-sample estimate.
    """
    train, test = (
        read_features(spark, feature_dir, split, settings) for split in (TRAIN, TEST)
    )
    require_columns(test, get_feature_columns(train), "the test features")
    if settings.wide_categories:
        model = WideUpliftModel.fit(train, settings.wide_categories, c, stored=True)
    else:
        model = UpliftModel.fit(train, c, settings.solver, stored=True)
    model.save(spark, join_path(output_dir, MODELS))
    train_scores, submission = run_concurrently(
        spark,
        [
            lambda: _rate_in_sample(model, train, output_dir),
            lambda: write_submission(model, test, output_dir, settings),
        ],
    )
    return TrainingResult(model, train_scores, submission)


def validate_model(
    spark: SparkSession,
    feature_dir: str,
    report_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    n_folds: int = 5,
    c: float = 1.0,
) -> DataFrame:
    """Write `cross_validation`, `calibration` and `penalty_search` for `train_features`; return `cross_validation`."""
    train = read_features(spark, feature_dir, TRAIN, settings)
    oof_scores = out_of_fold_scores(train, n_folds, c, settings.solver, stored=True)
    report_calibration(oof_scores, report_dir)
    fold_metrics = (
        with_fold_quality(oof_scores)
        .groupBy("fold", "uplift_at_30", "auuc")
        .agg(F.count("*").alias("n"))
    )
    tuning_results = tune_regularization(train, solver=settings.solver, stored=True)
    reports = {
        "cross_validation": (fold_metrics, ["fold"]),
        "penalty_search": (tuning_results, ["treatment_flg", "c"]),
    }
    return publish_reports(spark, reports, report_dir)["cross_validation"]


def report_calibration(oof_scores: DataFrame, report_dir: str) -> DataFrame:
    """Write `calibration`, one row per arm and out-of-fold score decile. Return the clients with their deciles."""
    clients = with_calibration(oof_scores)
    deciles = clients.drop("client_id", "target", "fold", "probability").distinct()
    write_report(
        deciles, join_path(report_dir, "calibration"), ["treatment_flg", "decile"]
    )
    return clients


def explain_saved_model(
    spark: SparkSession,
    feature_dir: str,
    model_dir: str,
    report_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write and return `input_importance`, the saved model's feature importance on `train_features`."""
    report = compute_feature_importance(
        UpliftModel.load(spark, model_dir),
        read_features(spark, feature_dir, TRAIN, settings),
    )
    return write_report(report, join_path(report_dir, "input_importance"), ["rank"])


def score_with_saved_model(
    spark: SparkSession,
    feature_dir: str,
    model_dir: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write and return the submission for `test_features` using a saved model of any type. Needs no training data."""
    clients = read_features(spark, feature_dir, TEST, settings)
    return write_submission(load_model(spark, model_dir), clients, output_dir, settings)


def write_submission(
    model: AnyUpliftModel,
    clients: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each client's ID and `uplift_score` as CSV, and return the written rows."""
    column_mapping = settings.columns
    scores = model.transform(clients).select("client_id", "uplift_score")
    return column_mapping.to_standard(
        write_csv(column_mapping.to_own(scores), join_path(output_dir, SUBMISSION))
    )


def read_submission(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a previously written submission with the standard column names."""
    return read_written_csv(
        spark,
        join_path(output_dir, SUBMISSION),
        "client_id string, uplift_score double",
    )


def export_audience(
    scored_df: DataFrame,
    output_dir: str,
    share: float = DEFAULT_TOP_SHARE,
    score: str = "score",
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the top `share` of clients by score as a CSV campaign contact list, and return the written rows."""
    column_mapping = settings.columns
    return column_mapping.to_standard(
        write_csv(
            column_mapping.to_own(select_top_audience(scored_df, share, score)),
            join_path(output_dir, AUDIENCE),
        )
    )


def _rate_in_sample(
    model: AnyUpliftModel, train: DataFrame, output_dir: str
) -> DataFrame:
    scores = materialize(
        model.transform(train).select(*LABELLED_CLIENT_COLUMNS, "uplift_score")
    )
    metrics = write_report(
        ranking_quality(scores, "uplift_score"), join_path(output_dir, METRICS), ["n"]
    ).first()
    logger.info("in-sample on %d clients: uplift at 30%% %.6f, AUUC %.6f", *metrics)
    return scores.withColumns(
        {"uplift_at_30": F.lit(metrics.uplift_at_30), "auuc": F.lit(metrics.auuc)}
    )
