"""Plans for evaluating the scores in `scored_clients` and selecting an audience from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlift.jobs.modelling import export_audience
from basketlift.operators import bootstrap, sketches, uplift_metrics
from basketlift.operators.clients import with_gender_flags
from basketlift.operators.feature_store import MISSING_TEXT, join_features
from basketlift.operators.uplift_metrics import BUDGET_SHARES, DEFAULT_TOP_SHARE
from basketlift.sources.scratch import new_folder
from basketlift.sources.tables import RawTables


def qini_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Qini curve: cumulative incremental conversions in descending score order, one point per client."""
    curve_df = uplift_metrics.qini_curve(_read_scored_clients(spark, data_dir))
    return curve_df.select(
        "client_id",
        "rank",
        *uplift_metrics.arm_indicators(),
        "population_share",
        "qini",
    )


def auuc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area under the Qini curve and the final Qini value."""
    curve_df = uplift_metrics.qini_curve(_read_scored_clients(spark, data_dir))
    return uplift_metrics.curve_metrics(curve_df).select("n", "auuc", "final_qini")


def best_contact_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optimal targeting cutoff: the rank, population share and score at which the Qini curve peaks."""
    return uplift_metrics.find_curve_peak(
        uplift_metrics.qini_curve(_read_scored_clients(spark, data_dir))
    )


def approx_qini_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate 100-point Qini curve with the score threshold of each point."""
    return sketches.approx_qini_curve(_read_scored_clients(spark, data_dir))


def uplift_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed uplift among the top-scoring clients for five contact budgets."""
    return uplift_metrics.uplift_at_k(
        _read_scored_clients(spark, data_dir), BUDGET_SHARES
    )


def uplift_at_k_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uplift for the top 30% and for all clients, each with a 95% bootstrap confidence interval."""
    return bootstrap.uplift_at_k_interval(
        _read_scored_clients(spark, data_dir), [DEFAULT_TOP_SHARE, 1.0]
    )


def uplift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed uplift per score decile; for a predictive score it decreases from first to last."""
    return uplift_metrics.uplift_by_decile(_read_scored_clients(spark, data_dir))


def ranker_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fine-grained `score` with the heuristic `rule_score`, and both with random targeting."""
    return uplift_metrics.compare_rankers(
        _read_scored_clients(spark, data_dir), ["score", "rule_score"]
    )


def ranking_quality_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranking quality metrics for each gender."""
    raw_tables = RawTables(spark, data_dir)
    gender_df = with_gender_flags(raw_tables.clients).select("client_id", "gender")
    scored_df = join_features(raw_tables.standard("scored_clients"), gender_df).fillna(
        {"gender": MISSING_TEXT}
    )
    return uplift_metrics.ranking_quality(scored_df, by=["gender"])


def top_k_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the contact list: the top 30% of clients by score."""
    return export_audience(
        _read_scored_clients(spark, data_dir), new_folder(spark, "campaign")
    )


def _read_scored_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).standard("scored_clients")
