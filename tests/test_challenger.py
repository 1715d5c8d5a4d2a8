"""Tests that boosted trees beat the baseline on a nonlinear effect and are fitted on training rows only."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlift.errors import UnusableArmError
from basketlift.jobs.challenger import compare_with_baseline
from basketlift.jobs.features import write_features
from basketlift.models.boosted import BoostedUpliftModel, BoostingParams
from basketlift.models.saved import load_model
from basketlift.models.validation import is_held_out
from basketlift.plans import modelling
from basketlift.plans.features_sql import FEATURE_STORE
from tests import brute_force
from tests.comparing import assert_same_rows, read_csv_folder, run_sql

SMALL_BOOSTING_CONFIG = BoostingParams(n_trees=3)


@pytest.fixture(scope="module")
def store(spark):
    """Return a synthetic feature store in which only clients aged 40 to 60 respond to treatment."""
    return spark.range(6000, numPartitions=2).selectExpr(
        "string(id) AS client_id",
        "int(id % 2) AS treatment_flg",
        "double(20 + id % 61) AS age",
        "int(pmod(hash(id), 100) < if(treatment_flg = 1 AND age BETWEEN 40 AND 60, 80, 30)) AS target",
        "if(id < 5000, 'train', 'test') AS dataset_split",
        "if(id % 3 = 0, 'F', NULL) AS gender",
    )


def test_saves_best_model_without_leaking_holdout_labels(spark, store, tmp_path):
    write_features(store, str(tmp_path))
    result_df = compare_with_baseline(
        spark, str(tmp_path), str(tmp_path), boosting=SMALL_BOOSTING_CONFIG
    )
    assert result_df.select("winner").distinct().collect() == [("challenger",)]
    columns = ["client_id", "p_treated", "p_control", "uplift_score"]
    assert_same_rows(
        load_model(spark, f"{tmp_path}/models").transform(store).select(columns),
        result_df.select(columns),
    )
    submitted_scores = (
        read_csv_folder(tmp_path / "submission")
        .set_index("client_id")
        .uplift_score.to_dict()
    )
    test_scores = result_df.where("dataset_split = 'test'").select(
        "client_id", "uplift_score"
    )
    assert submitted_scores == pytest.approx(dict(test_scores.collect()))

    is_unseen = is_held_out() | (F.col("dataset_split") == "test")
    write_features(
        store.withColumn("target", F.abs(F.col("target") - is_unseen.cast("int"))),
        str(tmp_path),
    )
    flipped_df = compare_with_baseline(
        spark, str(tmp_path), str(tmp_path), boosting=SMALL_BOOSTING_CONFIG
    )
    prediction_columns = ["client_id", "baseline_score", "p_treated", "p_control"]
    assert_same_rows(
        flipped_df.select(prediction_columns), result_df.select(prediction_columns)
    )
    assert read_csv_folder(tmp_path / "model_comparison").wins.tolist() == [True, False]
    assert not isinstance(load_model(spark, f"{tmp_path}/models"), BoostedUpliftModel)


def test_reported_auuc_matches_holdout_scores_for_both_models(spark, sample_dir):
    actual = modelling.boosted_challenger_job(spark, sample_dir).toPandas()
    features = run_sql(FEATURE_STORE, sample_dir).to_pandas()
    scored = features.merge(actual).assign(
        challenger_score=lambda df: df.p_treated - df.p_control
    )
    assert len(scored) == len(features) and scored.notna().all(axis=None)
    assert scored.held_out.equals(
        (scored.dataset_split == "train")
        & scored.client_id.map(brute_force.is_held_out)
    )

    holdout = scored[scored.held_out]
    train = scored[(scored.dataset_split == "train") & ~scored.held_out]
    expected_scores = brute_force.uplift_scores(
        train[features.columns], holdout[features.columns]
    )
    assert dict(zip(holdout.client_id, holdout.baseline_score)) == pytest.approx(
        expected_scores.to_dict(), abs=1e-4
    )
    auuc_by_model = {
        name: brute_force.ranking_quality(holdout, f"{name}_score")[1]
        for name in ("baseline", "challenger")
    }
    assert np.allclose(
        scored[["baseline_auuc", "challenger_auuc"]], list(auuc_by_model.values())
    )
    assert set(scored.winner) == {winner := max(auuc_by_model, key=auuc_by_model.get)}
    assert scored.uplift_score.equals(scored[f"{winner}_score"])


def test_fit_raises_on_empty_arm(store):
    with pytest.raises(UnusableArmError, match="'treatment_flg': 0"):
        BoostedUpliftModel.fit(
            store.where("treatment_flg = 1"), SMALL_BOOSTING_CONFIG, stored=True
        )
