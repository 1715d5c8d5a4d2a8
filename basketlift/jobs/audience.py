"""Publish and refresh a campaign's contact list without retraining its models."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.campaign import Campaign
from basketlift.errors import InputError
from basketlift.jobs.features import build_feature_store, read_features
from basketlift.jobs.modelling import MODELS
from basketlift.jobs.targeting import CONTACT_LIST
from basketlift.models.saved import AnyUpliftModel, load_model
from basketlift.models.uplift import UpliftModel
from basketlift.operators.drift import drift_report
from basketlift.operators.feature_store import (
    TEST,
    TRAIN,
    join_features,
    fill_nulls,
    get_feature_columns,
    filter_split,
)
from basketlift.operators.uplift_metrics import DEFAULT_TOP_SHARE, rank_audience
from basketlift.session import run_concurrently
from basketlift.settings import DEFAULT_SETTINGS, Settings
from basketlift.sources.files import join_path, exists
from basketlift.sources.scratch import materialize_columnar
from basketlift.sources.sinks import write_report, write_tables
from basketlift.sources.staging import resolve_published_path
from basketlift.sources.tables import RawTables

RANKING = "audience_ranking"
CHANGES = "audience_changes"
DRIFT = "feature_drift"


class AudienceRefresh(NamedTuple):
    """The refreshed features, and each client's `old_score`, `old_rank`, `new_score`, `new_rank` and `change`."""

    features: DataFrame
    comparison: DataFrame


def launch_audience(
    campaign: Campaign,
    output_dir: str,
    share: float = DEFAULT_TOP_SHARE,
    c: float = 1.0,
) -> DataFrame:
    """Write the feature store and `models`, then publish and return the initial `contact_list` of test clients.

    `audience_ranking` stores every client's score and rank as the baseline for the next refresh.
    """
    spark = campaign.spark
    settings = campaign.settings
    feature_store = build_feature_store(campaign, output_dir)
    model = UpliftModel.fit(feature_store, c, settings.solver, stored=True)
    model.save(spark, join_path(output_dir, MODELS))
    return _publish_audience(
        _rank_clients(model, filter_split(feature_store, TEST), share),
        {},
        output_dir,
        settings,
    )


def refresh_audience(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cutoff: datetime,
    settings: Settings = DEFAULT_SETTINGS,
    share: float = DEFAULT_TOP_SHARE,
) -> AudienceRefresh:
    """Score the test clients as of a new cutoff with the saved models, and replace the published contact list.

    Features are built from the purchase log and any late-arriving purchases; no labels are read. `audience_changes`
    lists added ('joins') and removed ('leaves') clients. The contact list, ranking and change report are replaced
    together, only after all three are fully written.
    """
    previous_path = resolve_published_path(spark, join_path(output_dir, RANKING))
    if not exists(spark, previous_path):
        raise InputError(f"no audience has been launched in {output_dir}")
    model = load_model(spark, join_path(output_dir, MODELS))
    features = materialize_columnar(
        _build_features_as_of(spark, input_dir, replace(settings, cutoff=cutoff))
    )
    ranking = _rank_clients(model, features, share)
    # Materialize the comparison, since publishing moves the previous ranking's files.
    comparison = materialize_columnar(
        _compare_rankings(
            settings.columns.to_standard(spark.read.parquet(previous_path)), ranking
        )
    )
    _publish_audience(
        ranking,
        {CHANGES: comparison.filter("change IN ('joins', 'leaves')")},
        output_dir,
        settings,
    )
    return AudienceRefresh(features, comparison)


def report_drift(
    spark: SparkSession,
    input_dir: str,
    feature_dir: str,
    report_dir: str,
    cutoff: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report feature drift between the stored train split and the test clients as of a new cutoff.

    Write and return `feature_drift`, the `drift_report` for every model input sorted by descending PSI, which shows
    whether the models need retraining. The current features are the ones `refresh_audience` would score.
    """
    train_features = filter_split(
        read_features(spark, feature_dir, settings=settings), TRAIN
    )
    current_features = materialize_columnar(
        _build_features_as_of(spark, input_dir, replace(settings, cutoff=cutoff))
    )
    report = drift_report(
        train_features, current_features, get_feature_columns(train_features)
    )
    return write_report(
        report, join_path(report_dir, DRIFT), [F.desc("psi"), "feature"]
    )


def _build_features_as_of(
    spark: SparkSession, input_dir: str, settings: Settings
) -> DataFrame:
    raw = RawTables(spark, input_dir, settings)
    purchases = raw.purchases_until(settings.cutoff)
    if raw.has("late_purchases"):
        purchases = purchases.unionByName(
            raw.standard("late_purchases").select(*purchases.columns)
        )
    campaign = Campaign(
        spark,
        input_dir,
        settings,
        given={"purchases": settings.columns.to_own(purchases)},
    )
    feature_dfs = run_concurrently(
        spark, [campaign.client_features, campaign.purchase_features]
    )
    return fill_nulls(join_features(raw.uplift_test, *feature_dfs))


def _rank_clients(model: AnyUpliftModel, clients: DataFrame, share: float) -> DataFrame:
    return rank_audience(model.transform(clients), share, "uplift_score")


def _compare_rankings(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    old_df, new_df = (
        ranking.selectExpr(
            "client_id",
            f"uplift_score AS {version}_score",
            f"rank AS {version}_rank",
            f"listed AS on_{version}",
        )
        for ranking, version in [(old_df, "old"), (new_df, "new")]
    )
    change_expr = "CASE WHEN on_old AND on_new THEN 'stays' WHEN on_new THEN 'joins' WHEN on_old THEN 'leaves' END"
    joined_df = old_df.join(new_df, "client_id", "full")
    return joined_df.withColumn(
        "change", F.coalesce(F.expr(change_expr), F.lit("outside"))
    ).drop("on_old", "on_new")


def _publish_audience(
    ranking: DataFrame,
    reports: dict[str, DataFrame],
    output_dir: str,
    settings: Settings,
) -> DataFrame:
    column_names = settings.columns
    outputs = reports | {CONTACT_LIST: ranking.filter("listed").drop("listed")}
    csv_tables = {name: column_names.to_own(df) for name, df in outputs.items()}
    written_tables = write_tables(
        ranking.sparkSession,
        output_dir,
        {RANKING: column_names.to_own(ranking)},
        csv_tables,
    )
    return column_names.to_standard(written_tables[CONTACT_LIST])
