"""Champion/challenger comparison of the logistic and boosted tree uplift models on a holdout set."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.functions.frames import (
    collect_small,
    create_literal_table,
    unpivot_features,
)
from basketlift.jobs.features import read_features
from basketlift.jobs.modelling import MODELS, SUBMISSION
from basketlift.models.boosted import BoostedUpliftModel, BoostingParams
from basketlift.models.uplift import UpliftModel
from basketlift.models.validation import is_held_out
from basketlift.operators.feature_store import (
    NON_FEATURE_COLUMNS,
    TEST,
    TRAIN,
    filter_split,
)
from basketlift.operators.uplift_metrics import LABELLED_CLIENT_COLUMNS, ranking_quality
from basketlift.session import run_concurrently
from basketlift.settings import DEFAULT_SETTINGS, Settings
from basketlift.sources.files import join_path
from basketlift.sources.scratch import materialize
from basketlift.sources.sinks import to_single_sorted_partition, write_tables

logger = logging.getLogger(__name__)

BASELINE, CHALLENGER = "baseline", "challenger"
COMPARISON = "model_comparison"
COMPARISON_SCHEMA = (
    "model string, n_held_out bigint, uplift_at_30 double, auuc double, wins boolean"
)


def compare_with_baseline(
    spark: SparkSession,
    feature_dir: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    c: float = 1.0,
    boosting: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Fit the baseline and challenger on 80% of the stored train clients and compare them on the 20% holdout.

    The challenger wins only with a strictly larger area under the Qini curve (AUUC). Writes `model_comparison`, the
    winning `models` (without refitting) and their `submission`. Returns every feature store row with the baseline
    score, the challenger's probabilities, both AUUC values, the `winner` and its `uplift_score`.
    """
    features_df = read_features(spark, feature_dir, settings=settings)
    is_holdout = (F.col("dataset_split") == TRAIN) & is_held_out()
    fit_df = features_df.filter(~is_holdout)
    baseline, challenger = run_concurrently(
        spark,
        [
            lambda: UpliftModel.fit(fit_df, c, settings.solver, stored=True),
            lambda: BoostedUpliftModel.fit(fit_df, boosting, stored=True),
        ],
    )
    score_cols = [
        baseline.score().alias(BASELINE),
        "p_treated",
        "p_control",
        F.col("uplift_score").alias(CHALLENGER),
    ]
    scores = materialize(
        challenger.transform(features_df).select(
            *NON_FEATURE_COLUMNS, is_holdout.alias("held_out"), *score_cols
        )
    )

    metrics_by_model = _evaluate_holdout(scores.filter("held_out"))
    auuc_by_model = {name: auuc for name, (_, _, auuc) in metrics_by_model.items()}
    winner = (
        CHALLENGER if auuc_by_model[CHALLENGER] > auuc_by_model[BASELINE] else BASELINE
    )
    logger.info(
        "the %s wins; the areas on held-out clients are %s", winner, auuc_by_model
    )

    (challenger if winner == CHALLENGER else baseline).save(
        spark, join_path(output_dir, MODELS)
    )
    comparison = create_literal_table(
        spark,
        [
            (name, *metrics, name == winner)
            for name, metrics in metrics_by_model.items()
        ],
        COMPARISON_SCHEMA,
    )
    uplift_score = F.col(winner).alias("uplift_score")
    submission = settings.columns.to_own(
        filter_split(scores, TEST).select("client_id", uplift_score)
    )
    write_tables(
        spark,
        output_dir,
        csv={
            COMPARISON: to_single_sorted_partition(comparison, ["model"]),
            SUBMISSION: submission,
        },
    )
    return scores.select(
        "client_id",
        "dataset_split",
        "held_out",
        F.col(BASELINE).alias("baseline_score"),
        "p_treated",
        "p_control",
        *(F.lit(auuc).alias(f"{name}_auuc") for name, auuc in auuc_by_model.items()),
        F.lit(winner).alias("winner"),
        uplift_score,
    )


def _evaluate_holdout(scores: DataFrame) -> dict[str, tuple[int, float, float]]:
    """Return the client count, uplift at 30% and AUUC for each model. All are 0 if the holdout is empty."""
    metrics_df = ranking_quality(
        unpivot_features(scores, [BASELINE, CHALLENGER], LABELLED_CLIENT_COLUMNS),
        "value",
        by=["feature"],
    )
    metrics_by_model = {
        name: tuple(metrics) for name, *metrics in collect_small(metrics_df, "models")
    }
    return dict.fromkeys([BASELINE, CHALLENGER], (0, 0.0, 0.0)) | metrics_by_model
