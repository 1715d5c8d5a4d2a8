"""Client and purchase features, and the feature store."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.campaign import Campaign
from basketlift.jobs import features as feature_jobs
from basketlift.jobs.client_tables import assemble_feature_store, store_client_tables
from basketlift.jobs.ingest import lay_out_by_day
from basketlift.jobs.late_purchases import merge_late_purchases, read_threshold_history
from basketlift.operators import sketches
from basketlift.operators.purchase_features import (
    MIX_FEATURES,
    SPEND_TREND,
    purchase_feature_names,
    window_feature_names,
    round_spend_features,
)
from basketlift.operators.purchase_lines import enrich_lines
from basketlift.operators.segments import (
    SEGMENTS,
    compute_segment_thresholds,
    with_segment_flags,
)
from basketlift.operators.tallies import TOTALS
from basketlift.settings import FileNames, Settings
from basketlift.sources.scratch import materialize, new_folder

ACTIVITY_FEATURES = (
    "transaction_cnt",
    "unique_product_cnt",
    "unique_store_cnt",
    "active_days",
    "period_days",
    "days_since_last_purchase",
)
RATIO_FEATURES = (
    "avg_spent_per_line",
    "avg_spent_per_transaction",
    "avg_qty_per_line",
    "avg_lines_per_transaction",
    "purchase_frequency_per_active_day",
    "category_diversity_proxy",
    "log_total_spent",
    "log_transaction_cnt",
)
THRESHOLD_COLUMNS = {
    "high_value_user": "spend_threshold",
    "inactive_user": "recency_threshold",
    "frequent_user": "transaction_threshold",
    "diverse_user": "product_threshold",
}
BACKFILL_WEEKS = 8


def client_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tenure, imputed age and gender flags of every client as of the campaign date."""
    return Campaign(spark, data_dir).client_features()


def enriched_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre-campaign purchase lines with product attributes, age in days and combined points."""
    campaign = Campaign(spark, data_dir)
    return enrich_lines(campaign.past_purchases, campaign.catalogue, campaign.cutoff)


def purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's line count and total spend, quantity and loyalty points."""
    return Campaign(spark, data_dir).purchase_features(["rows_cnt", *TOTALS])


def purchase_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's distinct receipt, product, store and active day counts, history length and recency."""
    return Campaign(spark, data_dir).purchase_features(ACTIVITY_FEATURES)


def product_mix_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each client's lines in their top category, in own-brand products and in alcohol."""
    return Campaign(spark, data_dir).purchase_features(MIX_FEATURES)


def recent_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's spend, receipt and product counts over the last 7, 30 and 90 days, and spend trend."""
    campaign = Campaign(spark, data_dir)
    return campaign.purchase_features(
        [*window_feature_names(campaign.settings.windows), SPEND_TREND]
    )


def purchase_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's basket averages, purchase frequency, diversity, and log-scaled spend and receipt count."""
    return Campaign(spark, data_dir).purchase_features(RATIO_FEATURES)


def quantile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's four segment flags, using exact 75th percentiles as thresholds."""
    return Campaign(spark, data_dir).purchase_features(list(SEGMENTS))


def purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 38 behavioural features for each client with purchase history."""
    return Campaign(spark, data_dir).purchase_features()


def feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 52-column feature table used for training and scoring, without writing it."""
    return Campaign(spark, data_dir).feature_store()


def feature_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature store, and return the written rows."""
    return feature_jobs.build_feature_store(
        Campaign(spark, data_dir), new_folder(spark, "features")
    )


def split_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature store and its train and test splits, and return control totals of both."""
    feature_dir = new_folder(spark, "features")
    feature_jobs.build_feature_store(Campaign(spark, data_dir), feature_dir)
    return feature_jobs.split_feature_store(spark, feature_dir)


def feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return eight weekly snapshots of the main features, ending on the campaign date."""
    campaign = Campaign(spark, data_dir)
    cutoffs = [
        campaign.cutoff - timedelta(weeks=weeks) for weeks in range(BACKFILL_WEEKS)
    ]
    return feature_jobs.backfill_features(
        campaign, cutoffs, new_folder(spark, "backfill")
    )


def late_purchase_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchase features, upsert each late-arriving batch, and return the final table."""
    return merge_late_purchases(
        Campaign(spark, data_dir), new_folder(spark, "late-purchases")
    )


def segment_threshold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact segment thresholds after the initial load and after each late-arriving batch."""
    output_dir = new_folder(spark, "late-purchases")
    merge_late_purchases(Campaign(spark, data_dir), output_dir)
    return read_threshold_history(spark, output_dir)


def colocated_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write client lists and features bucketed by client, and join them into the feature store without a shuffle."""
    feature_dir = new_folder(spark, "features")
    store_client_tables(Campaign(spark, data_dir), feature_dir)
    return assemble_feature_store(spark, feature_dir)


def daily_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the purchase log by day, and compute purchase features from it as of eight weeks before the campaign."""
    campaign = Campaign(spark, data_dir)
    partitioned_files = FileNames(
        purchases=lay_out_by_day(campaign.raw, new_folder(spark, "log"))
    )
    backfill_settings = Settings(
        files=partitioned_files,
        cutoff=campaign.cutoff - timedelta(weeks=BACKFILL_WEEKS),
    )
    return Campaign(spark, data_dir, backfill_settings).purchase_features(
        purchase_feature_names(backfill_settings.windows)
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each client's ten distinct counts using sketches."""
    campaign = Campaign(spark, data_dir)
    return sketches.approx_distinct_counts(
        campaign.past_purchases, campaign.cutoff, campaign.settings.windows
    )


def approx_quantile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's segment metrics and flags, with the approximate 75th percentiles used as thresholds."""
    features = Campaign(spark, data_dir).purchase_features(list(SEGMENTS.values()))
    segment_metrics = materialize(round_spend_features(features))
    thresholds = compute_segment_thresholds(
        segment_metrics, accuracy=sketches.PERCENTILE_ACCURACY
    )
    threshold_exprs = {
        THRESHOLD_COLUMNS[segment]: F.lit(value).cast("double")
        for segment, value in thresholds.items()
    }
    return with_segment_flags(segment_metrics.withColumns(threshold_exprs), thresholds)
