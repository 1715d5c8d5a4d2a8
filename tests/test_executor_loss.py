"""Tests that results are unchanged when executors lose their shuffle output and cached blocks mid-job."""

from basketlift import Campaign
from basketlift.models import newton
from basketlift.plans import modelling, ranking
from basketlift.plans.features_sql import FEATURE_STORE
from basketlift.plans.ranking_sql import QINI_CURVE
from tests.comparing import assert_same_rows, run_sql


def test_feature_store_survives_executor_loss(spark, odd_dir, lose_executor_data):
    store = Campaign(spark, odd_dir).feature_store()
    lose_executor_data()
    assert_same_rows(store, run_sql(FEATURE_STORE, odd_dir))


def test_ranking_survives_executor_loss_after_computing_partition_totals(
    spark, sample_dir, spark_settings, lose_executor_data
):
    with spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        curve = ranking.qini_curve(spark, sample_dir)
    lose_executor_data()
    assert_same_rows(curve, run_sql(QINI_CURVE, sample_dir))


def test_model_fit_survives_cache_loss_before_every_pass(
    spark, odd_dir, monkeypatch, lose_executor_data
):
    expected = modelling.treatment_propensity(spark, odd_dir).toArrow()
    original_one_pass = newton._one_pass
    monkeypatch.setattr(
        newton,
        "_one_pass",
        lambda *args: lose_executor_data() or original_one_pass(*args),
    )
    assert_same_rows(modelling.treatment_propensity(spark, odd_dir), expected)
