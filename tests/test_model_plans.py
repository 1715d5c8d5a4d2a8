"""Tests that compare the modelling plans with exact reference fits on the full feature matrix."""

import zlib
from functools import partial

import numpy as np
import pandas as pd
import pytest

from basketlift.plans import modelling
from basketlift.plans.features_sql import CLIENT_FEATURES, FEATURE_STORE
from basketlift.session import run_concurrently
from tests import brute_force
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def results(spark, sample_dir, odd_dir):
    """Return results keyed by (plan, data directory). On tables this small, running concurrently is much faster."""
    runs = [
        (modelling.two_model_fit, sample_dir),
        (modelling.two_model_fit, odd_dir),
        (modelling.model_save_load, odd_dir),
        (modelling.train_and_score_job, sample_dir),
        (modelling.raw_to_submission_job, odd_dir),
        (modelling.model_evaluation_job, sample_dir),
        (modelling.cross_validated_uplift, sample_dir),
        (modelling.penalty_search, sample_dir),
        (modelling.treatment_propensity, odd_dir),
        (modelling.propensity_adjusted_uplift, odd_dir),
        (modelling.model_calibration, sample_dir),
        (modelling.uplift_drivers, sample_dir),
    ]

    def run_plan(plan, data_dir):
        return plan(spark, data_dir).toPandas()

    return dict(
        zip(runs, run_concurrently(spark, [partial(run_plan, *args) for args in runs]))
    )


def splits(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    features = run_sql(FEATURE_STORE, data_dir).to_pandas()
    return (
        features[features.dataset_split == "train"],
        features[features.dataset_split == "test"],
    )


def assert_scores(actual: pd.DataFrame, expected: pd.Series) -> None:
    scores = actual.set_index("client_id").uplift_score.sort_index()
    pd.testing.assert_series_equal(scores, expected, atol=1e-4, check_names=False)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_coefficients_minimize_regularized_log_loss(results, request, folder):
    data_dir = request.getfixturevalue(folder)
    train, _ = splits(data_dir)
    coefficients = results[modelling.two_model_fit, data_dir].set_index(
        ["treatment_flg", "term"]
    )
    for arm, arm_pdf in train.groupby("treatment_flg"):
        actual = coefficients.loc[arm]
        expected = brute_force.fit_logistic_regression(arm_pdf)
        assert sorted(actual.index) == sorted(expected.index)
        assert set(actual.n_rows) == {len(arm_pdf)}
        assert brute_force.penalised_log_loss(
            arm_pdf, actual.coefficient
        ) == pytest.approx(brute_force.penalised_log_loss(arm_pdf, expected), 1e-9)


def test_loaded_models_match_reference_scores(results, odd_dir):
    actual = results[modelling.model_save_load, odd_dir]
    assert_scores(actual, brute_force.uplift_scores(*splits(odd_dir)))
    assert actual.uplift_score.equals(actual.score_before)


def test_submission_matches_reference_scores(results, sample_dir):
    actual = results[modelling.train_and_score_job, sample_dir]
    assert_scores(actual, brute_force.uplift_scores(*splits(sample_dir)))


def test_resumed_run_matches_reference_scores_and_features(results, odd_dir):
    train, test = splits(odd_dir)
    actual = results[modelling.raw_to_submission_job, odd_dir].sort_values("client_id")
    assert_scores(actual, brute_force.uplift_scores(train, test))
    feature_cols = ["transaction_cnt", "total_spent"]
    assert actual[feature_cols].to_numpy() == pytest.approx(
        test.sort_values("client_id")[feature_cols].to_numpy()
    )


def test_in_sample_metrics_match_returned_scores(results, sample_dir):
    train, _ = splits(sample_dir)
    actual = results[modelling.model_evaluation_job, sample_dir]
    assert_scores(actual, brute_force.uplift_scores(train, train))
    (metrics,) = (
        actual[["uplift_at_30", "auuc"]].drop_duplicates().itertuples(index=False)
    )
    assert tuple(metrics) == pytest.approx(
        brute_force.ranking_quality(actual, "uplift_score")
    )


def test_cross_validation_scores_are_out_of_fold(results, sample_dir):
    train, _ = splits(sample_dir)
    actual = results[modelling.cross_validated_uplift, sample_dir]
    assert sorted(actual.client_id) == sorted(train.client_id)
    assert actual.fold.value_counts(normalize=True).between(0.14, 0.26).all()
    for _, fold_pdf in actual.groupby("fold"):
        in_fold = train.client_id.isin(fold_pdf.client_id)
        assert_scores(
            fold_pdf, brute_force.uplift_scores(train[~in_fold], train[in_fold])
        )
        (metrics,) = (
            fold_pdf[["uplift_at_30", "auuc"]].drop_duplicates().itertuples(index=False)
        )
        assert tuple(metrics) == pytest.approx(
            brute_force.ranking_quality(fold_pdf, "uplift_score")
        )


def test_regularization_tuning_selects_lowest_holdout_loss(results, sample_dir):
    train, _ = splits(sample_dir)
    actual = results[modelling.penalty_search, sample_dir]
    assert len(actual) == 8
    assert list(actual.index[actual.chosen]) == sorted(
        actual.groupby("treatment_flg").holdout_log_loss.idxmin()
    )
    for row in actual.itertuples():
        arm_pdf = train[train.treatment_flg == row.treatment_flg]
        is_holdout = arm_pdf.client_id.map(
            lambda client_id: zlib.crc32(client_id.encode()) % 5 == 0
        )
        p = brute_force.probability(
            arm_pdf[is_holdout],
            brute_force.fit_logistic_regression(arm_pdf[~is_holdout], row.c),
        ).clip(1e-15, 1 - 1e-15)
        loss = -np.log(p.where(arm_pdf.target[is_holdout] == 1, 1 - p)).mean()
        assert (row.n_fit, row.n_holdout) == ((~is_holdout).sum(), is_holdout.sum())
        assert row.holdout_log_loss == pytest.approx(loss, rel=1e-4)


def test_propensity_scores_match_reference_fit(results, odd_dir):
    sql = f"FROM uplift_train LEFT JOIN ({CLIENT_FEATURES}) USING (client_id) WHERE treatment_flg IS NOT NULL"
    train = (
        run_sql(sql, odd_dir)
        .to_pandas()
        .drop(columns="gender")
        .fillna(0)
        .sort_values("client_id")
    )
    actual = results[modelling.treatment_propensity, odd_dir].sort_values("client_id")
    expected = brute_force.probability(
        train, brute_force.fit_logistic_regression(train, outcome="treatment_flg")
    )
    assert actual.propensity.to_numpy() == pytest.approx(expected.to_numpy(), abs=1e-5)


def test_adjusted_uplift_uses_inverse_propensity_weighting(results, odd_dir):
    labels = run_sql(
        "SELECT client_id, target FROM uplift_train WHERE target IS NOT NULL", odd_dir
    ).to_pandas()
    clients = results[modelling.treatment_propensity, odd_dir].merge(labels)
    weighted = clients.assign(
        weight=1 / abs(1 - clients.treatment_flg - clients.propensity.clip(0.01, 0.99))
    )
    (_, control), (_, treated) = weighted.groupby("treatment_flg")
    rates = [
        np.average(arm_pdf.target, weights=arm_pdf.weight)
        for arm_pdf in (treated, control)
    ]
    expected = [
        len(treated),
        len(control),
        treated.target.mean() - control.target.mean(),
        *rates,
        rates[0] - rates[1],
    ]
    assert results[modelling.propensity_adjusted_uplift, odd_dir].iloc[
        0
    ].tolist() == pytest.approx(expected)


def test_calibration_uses_out_of_fold_predictions_per_arm(results, sample_dir):
    (train, _), actual = splits(sample_dir), results[
        modelling.model_calibration, sample_dir
    ].set_index("client_id")
    for _, arm_pdf in train.groupby("treatment_flg"):
        in_fold = actual.fold[arm_pdf.client_id].to_numpy() == 1
        expected = brute_force.probability(
            arm_pdf[in_fold], brute_force.fit_logistic_regression(arm_pdf[~in_fold])
        )
        assert actual.probability[arm_pdf.client_id[in_fold]].tolist() == pytest.approx(
            expected.tolist(), abs=1e-4
        )
    decile_means = actual.groupby(["treatment_flg", "decile"]).transform("mean")
    assert np.allclose(
        actual.gap, decile_means.probability - decile_means.target
    ) and len(actual) == len(train)


def test_feature_importance_matches_reference_score_shifts(results, sample_dir):
    (train, _), actual = splits(sample_dir), results[
        modelling.uplift_drivers, sample_dir
    ].sort_values("rank")
    control_coefs, treated_coefs = (
        brute_force.fit_logistic_regression(arm_pdf)
        for _, arm_pdf in train.groupby("treatment_flg")
    )

    def predict_uplift(features: pd.DataFrame) -> pd.Series:
        return brute_force.probability(
            features, treated_coefs
        ) - brute_force.probability(features, control_coefs)

    for name, importance, mean_shift, _ in actual.itertuples(index=False):
        baseline = train[name].mode()[0] if name == "gender" else train[name].median()
        shifts = predict_uplift(train) - predict_uplift(
            train.assign(**{name: baseline})
        )
        assert (importance, mean_shift) == pytest.approx(
            (shifts.abs().mean(), shifts.mean()), abs=1e-4
        )
    assert len(actual) == 48 and actual.importance.is_monotonic_decreasing
