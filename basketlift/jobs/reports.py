"""Publish reports on the raw tables, the experiment, the feature store and client rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.campaign import Campaign
from basketlift.functions.aggregates import CONTROL, TREATED, value_for_arm
from basketlift.functions.frames import numeric_columns, require_columns
from basketlift.jobs.features import build_feature_store
from basketlift.operators import audits, experiment, profiling, uplift_metrics
from basketlift.operators.bootstrap import conversion_interval, uplift_at_k_interval
from basketlift.operators.correlation import correlation_matrix
from basketlift.operators.distributions import ColumnDistributions
from basketlift.operators.experiment import COVARIATES
from basketlift.operators.feature_store import TRAIN, filter_split, sample_feature_store
from basketlift.operators.purchase_features import MAIN_FEATURES, round_spend_features
from basketlift.operators.purchase_lines import get_client_history
from basketlift.operators.segments import SEGMENTS, segment_counts
from basketlift.operators.sketches import approx_qini_curve
from basketlift.operators.uplift_metrics import BUDGET_SHARES, LABELLED_CLIENT_COLUMNS
from basketlift.sources.files import join_path
from basketlift.sources.sinks import Report, publish_reports, write_parquet
from basketlift.sources.tables import CAMPAIGN_TABLES, SMALL_TABLES


def profile_raw_tables(campaign: Campaign, report_dir: str) -> DataFrame:
    """Write `table_profiles` and `data_dictionary` for all raw tables except the purchase log.

    Returns the data dictionary joined with the table profiles.
    """
    tables = campaign.raw.open_all(SMALL_TABLES)
    profiles = profiling.table_overview(tables).select(
        "table_name",
        "n_rows",
        "n_cols",
        "missing_total",
        F.col("duplicates").alias("duplicate_rows"),
    )
    reports = {
        "table_profiles": (profiles, ["table_name"]),
        "data_dictionary": (
            profiling.data_dictionary(tables),
            ["table_name", "position"],
        ),
    }
    written = publish_reports(campaign.spark, reports, report_dir)
    return (
        written["data_dictionary"]
        .drop("position")
        .join(written["table_profiles"], "table_name")
    )


def audit_purchases(campaign: Campaign, report_dir: str) -> DataFrame:
    """Profile the purchase log, run the data quality checks the features rely on, and return `key_coverage`.

    Reports are written as CSV, except `receipt_spend_audit`, which is Parquet because it has one row per client.
    """
    raw = campaign.raw
    raw.open_all(CAMPAIGN_TABLES)
    purchases, cutoff = raw.purchases, campaign.cutoff
    coverage = audits.campaign_key_coverage(
        raw.clients, raw.products, purchases, raw.uplift_train, raw.uplift_test
    )
    reports: dict[str, Report] = {
        "key_coverage": (coverage, ["relation"]),
        "cutoff_audit": (
            audits.cutoff_audit(raw.clients, purchases, cutoff),
            ["cutoff"],
        ),
        "purchase_dictionary": (
            profiling.data_dictionary({"purchases": purchases}),
            ["position"],
        ),
        "purchase_summary": (
            ColumnDistributions(purchases, numeric_columns(purchases)).summary(),
            ["feature"],
        ),
    }
    spend_audit = audits.audit_receipt_spend(get_client_history(purchases, cutoff))
    write_parquet(
        campaign.settings.columns.to_own(spend_audit),
        join_path(report_dir, "receipt_spend_audit"),
    )
    return publish_reports(campaign.spark, reports, report_dir)["key_coverage"]


def report_experiment(
    campaign: Campaign, report_dir: str, charts: bool = False
) -> DataFrame:
    """Write reports on data quality, arm sizes, conversion and covariate balance, plus chart data if `charts` is set.

    Returns one row per arm, each with the overall `observed_uplift` and the largest imbalance, `max_abs_smd`.
    """
    raw = campaign.raw
    overview = profiling.table_overview(raw.open_all(SMALL_TABLES))
    experiment_df = campaign.experiment_frame()
    arm_col = "treatment_flg"
    distributions = ColumnDistributions(
        experiment_df, COVARIATES if charts else ["age"], by=[arm_col]
    )
    reports: dict[str, Report] = {
        "table_overview": (overview, ["table_name"]),
        "clients_missing_report": (
            profiling.missing_report(raw.as_delivered("clients")),
            ["position"],
        ),
        "products_missing_report": (
            profiling.missing_report(raw.as_delivered("products")),
            ["position"],
        ),
        "train_missing_report": (
            profiling.missing_report(raw.as_delivered("uplift_train")),
            ["position"],
        ),
        "treatment_distribution": (
            experiment.treatment_distribution(experiment_df),
            [F.desc("count"), arm_col],
        ),
        "conversion_by_group": (
            experiment.conversion_by_group(experiment_df),
            [arm_col],
        ),
        "smd_report": (
            experiment.balance_report(experiment_df, COVARIATES),
            [F.desc_nulls_last("abs_smd"), "feature"],
        ),
        "age_summary_by_treatment": (
            distributions.summary().filter("feature = 'age'").drop("feature"),
            [arm_col],
        ),
    }
    if charts:
        reports |= {
            "conversion_interval": (conversion_interval(experiment_df), [arm_col]),
            "covariate_histograms": (
                distributions.histogram(),
                ["feature", arm_col, "bin"],
            ),
            "covariate_density": (
                distributions.density(),
                ["feature", arm_col, "point"],
            ),
            "covariate_box_stats": (distributions.box_stats(), ["feature", arm_col]),
            "gender_by_treatment": (
                experiment.category_by_treatment(experiment_df, "gender"),
                [arm_col, "gender"],
            ),
            "experiment_correlations": _correlation_report(
                experiment_df, [*COVARIATES, "target", arm_col]
            ),
        }
    written = publish_reports(campaign.spark, reports, report_dir)

    conversion = written["conversion_by_group"].select(
        arm_col, "count", "positives", "conversion_rate"
    )
    treated_rate, control_rate = (
        F.max(value_for_arm(arm, F.col("conversion_rate")))
        for arm in (TREATED, CONTROL)
    )
    return (
        written["treatment_distribution"]
        .withColumnRenamed("count", "n_clients")
        .join(conversion, arm_col, "left")
        .withColumn(
            "observed_uplift", conversion.agg(treated_rate - control_rate).scalar()
        )
        .withColumn("max_abs_smd", written["smd_report"].agg(F.max("abs_smd")).scalar())
    )


def report_features(
    campaign: Campaign, feature_dir: str, report_dir: str, charts: bool = False
) -> DataFrame:
    """Build the feature store and write its data quality reports, plus chart data if `charts` is set.

    Returns the summary statistics of the main features.
    """
    features_df = build_feature_store(campaign, feature_dir)
    main_cols = [name for name in MAIN_FEATURES if name in features_df.columns]
    constant_features = (
        profiling.find_constant_columns(features_df)
        .filter("is_constant")
        .select("feature")
    )
    reports: dict[str, Report] = {
        "feature_missing_report": (profiling.missing_report(features_df), ["position"]),
        "constant_features": (constant_features, ["feature"]),
        "feature_sample_table": (sample_feature_store(features_df), ["position"]),
        "feature_summary_stats": (
            ColumnDistributions(features_df, main_cols).summary(),
            ["feature"],
        ),
    }
    if charts:
        rounded_df = round_spend_features(features_df)
        overall_distributions = ColumnDistributions(rounded_df, main_cols)
        arm_distributions = ColumnDistributions(
            filter_split(rounded_df, TRAIN), main_cols, by=["treatment_flg"]
        )
        reports |= {
            "feature_histograms": (
                overall_distributions.histogram(),
                ["feature", "bin"],
            ),
            "feature_density": (overall_distributions.density(), ["feature", "point"]),
            "feature_box_stats": (
                arm_distributions.box_stats(),
                ["feature", "treatment_flg"],
            ),
            "segment_counts": (segment_counts(features_df), ["segment", "flag"]),
            "feature_correlations": _correlation_report(
                features_df, [*main_cols, *SEGMENTS]
            ),
        }
    return publish_reports(campaign.spark, reports, report_dir)["feature_summary_stats"]


def report_ranking(
    scored_df: DataFrame, report_dir: str, score_col: str = "score"
) -> DataFrame:
    """Write ranking metrics for the scored clients of a completed campaign, and return the uplift at 30% and AUUC."""
    require_columns(
        scored_df, [*LABELLED_CLIENT_COLUMNS, score_col], "the scored clients"
    )
    reports: dict[str, Report] = {
        "ranking_quality": (
            uplift_metrics.ranking_quality(scored_df, score_col),
            ["n"],
        ),
        "uplift_at_k": (
            uplift_at_k_interval(scored_df, BUDGET_SHARES, score_col),
            ["k"],
        ),
        "uplift_by_decile": (
            uplift_metrics.uplift_by_decile(scored_df, score_col),
            ["decile"],
        ),
        "qini_points": (approx_qini_curve(scored_df, score_col), ["point"]),
    }
    return publish_reports(scored_df.sparkSession, reports, report_dir)[
        "ranking_quality"
    ]


def _correlation_report(df: DataFrame, columns: Sequence[str]) -> Report:
    return correlation_matrix(df, columns), ["feature_a", "feature_b"]
