"""Build a campaign contact list from raw tables, sized by the peak of the Qini curve."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.campaign import Campaign
from basketlift.functions.frames import create_literal_table, union_all
from basketlift.jobs.features import build_feature_store
from basketlift.jobs.modelling import MODELS
from basketlift.models.uplift import UpliftModel
from basketlift.models.validation import out_of_fold_scores
from basketlift.operators.feature_store import TEST, TRAIN, filter_split
from basketlift.operators.ranking import rank_by_score
from basketlift.operators.uplift_metrics import (
    arm_indicators,
    find_curve_peak,
    qini,
    require_binary_treatment,
)
from basketlift.session import run_concurrently
from basketlift.sources.files import join_path
from basketlift.sources.sinks import write_csv, write_report

logger = logging.getLogger(__name__)

CONTACT_SHARE = "contact_share"
CONTACT_LIST = "contact_list"


def target_campaign(
    campaign: Campaign, output_dir: str, n_folds: int = 5, c: float = 1.0
) -> DataFrame:
    """Write the feature store, the models, the optimal `contact_share` and the `contact_list` of test clients.

    The share maximizes the Qini curve of the train clients' out-of-fold scores, or is 0 if the curve is never
    positive. Returns each client's score, its rank within its split, and a `selected` flag for the top share.
    """
    spark = campaign.spark
    solver = campaign.settings.solver
    features_df = build_feature_store(campaign, output_dir)
    require_binary_treatment(features_df)
    oof_scores, model = run_concurrently(
        spark,
        [
            lambda: out_of_fold_scores(features_df, n_folds, c, solver, stored=True),
            lambda: UpliftModel.fit(features_df, c, solver, stored=True),
        ],
    )
    ranked_train = rank_by_score(
        oof_scores.withColumn("dataset_split", F.lit(TRAIN)),
        "uplift_score",
        running=arm_indicators(),
    )
    test_scores = model.transform(filter_split(features_df, TEST)).select(
        "client_id", "dataset_split", "uplift_score"
    )
    ranked_test = rank_by_score(test_scores, "uplift_score")

    qini_curve = ranked_train.withColumns(
        {"population_share": F.expr("rank / population"), "qini": qini()}
    )
    peak = find_curve_peak(qini_curve, "uplift_score").first()
    n_train = oof_scores.count()
    cutoff_rank = peak.rank if peak.qini > 0 else 0
    summary = {"peak_qini": peak.qini, "contact_share": cutoff_rank / n_train}
    logger.info(
        "contacting the best %(contact_share).4f of clients, at a Qini value of %(peak_qini).2f",
        summary,
    )
    # Cross-multiply instead of dividing, so that floating-point rounding cannot affect the client at the boundary.
    is_selected = (
        F.col("rank").cast("decimal(19)") * n_train
        <= F.col("population").cast("decimal(19)") * cutoff_rank
    )

    contacts = campaign.settings.columns.to_own(
        ranked_test.filter(is_selected).select("client_id", "rank", "uplift_score")
    )
    report = create_literal_table(
        spark, [list(summary.values())], "peak_qini double, contact_share double"
    )
    run_concurrently(
        spark,
        [
            lambda: model.save(spark, join_path(output_dir, MODELS)),
            lambda: write_report(
                report, join_path(output_dir, CONTACT_SHARE), ["contact_share"]
            ),
            lambda: write_csv(contacts, join_path(output_dir, CONTACT_LIST)),
        ],
    )
    selection_cols = [
        *(F.lit(value).alias(name) for name, value in summary.items()),
        is_selected.alias("selected"),
    ]
    return union_all([ranked_train, ranked_test]).select(
        "client_id", "dataset_split", "fold", "uplift_score", "rank", *selection_cols
    )
