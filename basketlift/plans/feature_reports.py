"""Feature profiling reports: missing values, constant columns, distributions, correlations and balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.campaign import Campaign
from basketlift.functions.frames import numeric_columns
from basketlift.jobs.reports import report_features
from basketlift.operators import experiment, profiling, segments
from basketlift.operators.correlation import correlation_matrix
from basketlift.operators.distributions import ColumnDistributions, describe
from basketlift.operators.feature_store import (
    NON_FEATURE_COLUMNS,
    SAMPLE_FEATURES,
    SPLITS,
    TEST,
    TRAIN,
    filter_split,
    sample_feature_store,
)
from basketlift.operators.purchase_features import MAIN_FEATURES, round_spend_features
from basketlift.sources.scratch import new_folder
from basketlift.sources.sinks import write_report

TOP_MISSING_LIMIT = 20


def feature_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature store and its quality reports, and return the summary of the main features."""
    return report_features(
        Campaign(spark, data_dir),
        new_folder(spark, "features"),
        new_folder(spark, "reports"),
    )


def client_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the numeric and string columns of the client features."""
    return describe(Campaign(spark, data_dir).client_features())


def top_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 feature store columns with the most missing values before nulls are filled."""
    report = profiling.missing_report(
        Campaign(spark, data_dir).feature_store(filled=False)
    )
    return report.filter(F.col("position") <= TOP_MISSING_LIMIT).select(
        "position", "feature", "missing", "missing_ratio"
    )


def constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each numeric column is constant in the full feature store, the train split and the test split."""
    scopes = {"all": F.lit(True)} | {
        split: F.col("dataset_split") == split for split in SPLITS
    }
    return profiling.find_constant_columns(
        Campaign(spark, data_dir).feature_store(), scopes
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the main features and segment flags, to identify redundant model inputs."""
    feature_names = [*MAIN_FEATURES, *segments.SEGMENTS]
    return correlation_matrix(
        Campaign(spark, data_dir).feature_store(feature_names), feature_names
    ).drop("n")


def feature_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deterministic 50-row sample of the feature store."""
    sample = sample_feature_store(
        Campaign(spark, data_dir).feature_store(SAMPLE_FEATURES)
    )
    return write_report(sample, new_folder(spark, "feature-sample"), ["position"])


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the campaign clients inside and outside each segment."""
    return segments.segment_counts(
        Campaign(spark, data_dir).feature_store(list(segments.SEGMENTS))
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an equal-width histogram of each main feature over the campaign clients."""
    return ColumnDistributions(
        _load_main_features(spark, data_dir), MAIN_FEATURES
    ).histogram()


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of each main feature, scaled to overlay its histogram."""
    return ColumnDistributions(
        _load_main_features(spark, data_dir), MAIN_FEATURES
    ).density()


def feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles, whiskers and outlier counts of each main feature per arm."""
    train = filter_split(_load_main_features(spark, data_dir), TRAIN)
    return ColumnDistributions(train, MAIN_FEATURES, by=["treatment_flg"]).box_stats()


def feature_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised mean difference between the arms for each numeric feature."""
    train = filter_split(Campaign(spark, data_dir).feature_store(), TRAIN)
    report = experiment.balance_report(train, _get_numeric_features(train))
    return report.select("feature", "mean_treated", "mean_control", "smd", "imbalanced")


def train_test_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure covariate shift between the train and test splits for each numeric feature."""
    features = Campaign(spark, data_dir).feature_store()
    split = F.col("dataset_split")
    report = experiment.compare_groups(
        features,
        _get_numeric_features(features),
        test=split == TEST,
        train=split == TRAIN,
    )
    return report.select(
        "feature",
        "mean_train",
        "mean_test",
        "smd",
        F.col("imbalanced").alias("shifted"),
    )


def _load_main_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return round_spend_features(Campaign(spark, data_dir).feature_store(MAIN_FEATURES))


def _get_numeric_features(features: DataFrame) -> list[str]:
    return numeric_columns(features.drop(*NON_FEATURE_COLUMNS))
