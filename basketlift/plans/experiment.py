"""Experiment analyses: randomisation checks, and treatment effects overall and by subgroup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlift.campaign import Campaign
from basketlift.jobs.design import design_experiment
from basketlift.jobs.reports import report_experiment
from basketlift.operators import bootstrap, experiment, sales
from basketlift.operators.correlation import correlation_matrix
from basketlift.operators.distributions import ColumnDistributions
from basketlift.operators.experiment import COVARIATES, filter_labelled
from basketlift.operators.feature_store import join_features, fill_nulls
from basketlift.operators.purchase_features import MAIN_FEATURES, round_spend_features
from basketlift.operators.purchase_lines import compute_home_stores
from basketlift.operators.segments import SEGMENTS
from basketlift.sources.scratch import new_folder
from basketlift.sources.tables import RawTables


def experiment_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the experiment reports, and return the summary metrics per arm."""
    return report_experiment(Campaign(spark, data_dir), new_folder(spark, "reports"))


def experiment_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the experiment's clients with their raw attributes and tenure."""
    return Campaign(spark, data_dir).experiment_frame()


def treatment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and share of each arm."""
    return experiment.treatment_distribution(RawTables(spark, data_dir).uplift_train)


def conversion_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion rate of each arm."""
    return experiment.conversion_by_group(RawTables(spark, data_dir).uplift_train)


def observed_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average treatment effect: treated minus control conversion rate."""
    return experiment.observed_uplift(
        filter_labelled(RawTables(spark, data_dir).uplift_train)
    )


def conversion_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arm's conversion rate with a 95% bootstrap confidence interval."""
    return bootstrap.conversion_interval(RawTables(spark, data_dir).uplift_train)


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised mean difference between the arms for each covariate."""
    report = experiment.balance_report(experiment_frame(spark, data_dir), COVARIATES)
    return report.drop("mean_treated", "mean_control")


def gender_by_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of raw gender codes in each arm."""
    raw = RawTables(spark, data_dir)
    return experiment.category_by_treatment(
        join_features(raw.uplift_train, raw.clients), "gender"
    )


def age_summary_by_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of raw ages in each arm."""
    raw = RawTables(spark, data_dir)
    age_distributions = ColumnDistributions(
        join_features(raw.uplift_train, raw.clients), ["age"], by=["treatment_flg"]
    )
    return age_distributions.summary().drop("feature")


def experiment_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the covariates, the outcome and the treatment flag."""
    return correlation_matrix(
        experiment_frame(spark, data_dir), [*COVARIATES, "target", "treatment_flg"]
    )


def covariate_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an equal-width histogram of each covariate per arm, with the same bin edges for both arms."""
    return _covariate_distributions_by_arm(spark, data_dir).histogram()


def covariate_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of each covariate per arm, scaled to overlay its histogram."""
    return _covariate_distributions_by_arm(spark, data_dir).density()


def covariate_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles, whiskers and outlier counts of each covariate per arm."""
    return _covariate_distributions_by_arm(spark, data_dir).box_stats()


def uplift_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed uplift inside and outside each behavioural segment."""
    campaign = Campaign(spark, data_dir)
    clients = join_features(
        filter_labelled(campaign.raw.uplift_train),
        campaign.purchase_features(list(SEGMENTS)),
    )
    uplift = experiment.uplift_by_value(fill_nulls(clients), list(SEGMENTS))
    return uplift.withColumnsRenamed({"feature": "segment", "value": "flag"})


def uplift_by_feature_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed uplift per quartile of each main feature, to screen for heterogeneous treatment effects."""
    campaign = Campaign(spark, data_dir)
    clients = join_features(
        filter_labelled(campaign.raw.uplift_train),
        campaign.purchase_features(MAIN_FEATURES),
    )
    return experiment.uplift_by_quartile(
        round_spend_features(fill_nulls(clients)), MAIN_FEATURES
    )


def uplift_by_home_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed uplift per store, attributing each client to their most-used store."""
    campaign = Campaign(spark, data_dir)
    home_stores = compute_home_stores(campaign.past_purchases, campaign.cutoff)
    return experiment.observed_uplift(
        filter_labelled(campaign.raw.uplift_train).join(home_stores, "client_id"),
        ["store_id"],
    )


def sales_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incremental spend, quantity and transactions per treated client, both raw and CUPED-adjusted."""
    campaign = Campaign(spark, data_dir)
    return sales.sales_uplift(
        campaign.raw.uplift_train, campaign.raw.purchases, campaign.cutoff
    )


def _covariate_distributions_by_arm(
    spark: SparkSession, data_dir: str
) -> ColumnDistributions:
    return ColumnDistributions(
        experiment_frame(spark, data_dir), COVARIATES, by=["treatment_flg"]
    )


def experiment_design_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a stratified assignment of the test clients to the arms of a new experiment, and check its balance."""
    return design_experiment(Campaign(spark, data_dir), new_folder(spark, "design"))
