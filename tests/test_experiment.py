"""Tests for treatment/control comparisons and their bootstrap confidence intervals."""

import math

import pytest

from basketlift.operators import experiment
from basketlift.operators.bootstrap import conversion_interval, uplift_at_k_interval
from basketlift.plans import experiment as experiment_plans
from basketlift.plans import ranking as ranking_plans
from basketlift.plans.ranking_sql import UPLIFT_AT_K
from basketlift.sources.schemas import SCORED_CLIENTS
from tests.comparing import run_sql


def assert_near_normal_interval(row, estimate: float, standard_error: float) -> None:
    expected = (estimate - 1.96 * standard_error, estimate + 1.96 * standard_error)
    assert (row.ci_low, row.ci_high) == pytest.approx(
        expected, abs=0.4 * standard_error
    )


def test_conversion_and_uplift_on_full_size_campaign(spark):
    control = spark.range(100_058).selectExpr("0 AS arm", "int(id < 60363) AS bought")
    treated = spark.range(99_981).selectExpr("1 AS arm", "int(id < 63639) AS bought")
    clients = control.union(treated)
    assert sorted(
        experiment.conversion_by_group(clients, "arm", "bought").collect()
    ) == [
        (0, pytest.approx(0.603280, abs=1e-6), 100_058, 60_363),
        (1, pytest.approx(0.636511, abs=1e-6), 99_981, 63_639),
    ]
    uplift = (
        experiment.observed_uplift(clients, treatment="arm", target="bought")
        .first()
        .uplift
    )
    assert uplift == pytest.approx(0.033231, abs=1e-6)


def test_null_arm_is_counted_but_excluded_from_comparisons(table):
    clients = table(
        "treatment_flg int, target int", (1, 1), (0, None), (None, 0), (None, 1)
    )
    assert set(experiment.treatment_distribution(clients).collect()) == {
        (1, 1, 0.25),
        (0, 1, 0.25),
        (None, 2, 0.5),
    }
    assert sorted(experiment.conversion_by_group(clients).collect()) == [
        (0, None, 0, 0),
        (1, 1.0, 1, 1),
    ]
    assert experiment.observed_uplift(clients).first().uplift is None


def test_standardized_mean_differences_including_edge_cases(table):
    clients = table(
        "treatment_flg int, shifted double, constant double, lone double, absent double",
        (1, 2, 0.1, 9, 1),
        (1, 3, 0.1, None, 2),
        (1, 4, 0.1, None, 3),
        (0, 1, 0.7, 1, None),
        (0, 2, 0.7, 2, None),
        (0, 3, 0.7, 3, None),
        (None, 99, 99, 99, 99),
    )
    report = experiment.balance_report(
        clients.repartition(3), clients.columns[1:]
    ).collect()
    assert {row.feature: (row.smd, row.imbalanced) for row in report} == {
        "shifted": (pytest.approx(1), True),
        "constant": (0, False),
        "lone": (0, False),
        "absent": (None, False),
    }


def test_conversion_intervals_are_deterministic_and_match_normal_approximation(
    spark, sample_dir
):
    arms = sorted(experiment_plans.conversion_interval(spark, sample_dir).collect())
    assert [arm.treatment_flg for arm in arms] == [0, 1]
    assert arms == sorted(
        experiment_plans.conversion_interval(spark, sample_dir).collect()
    )
    for arm in arms:
        rate = arm.conversion_rate
        assert_near_normal_interval(arm, rate, math.sqrt(rate * (1 - rate) / arm.n))


def test_uplift_intervals_match_normal_approximation(spark, sample_dir):
    expected_by_k = run_sql(UPLIFT_AT_K, sample_dir).to_pandas().set_index("k")
    rows = sorted(ranking_plans.uplift_at_k_interval(spark, sample_dir).collect())
    assert [row.k for row in rows] == [0.3, 1.0]
    for row in rows:
        expected = expected_by_k.loc[row.k]
        arms = [
            (expected.rate_treated, expected.n_treated),
            (expected.rate_control, expected.n_control),
        ]
        assert (row.n_top, row.uplift) == (
            expected.n_top,
            pytest.approx(expected.uplift),
        )
        assert_near_normal_interval(
            row,
            expected.uplift,
            math.sqrt(sum(rate * (1 - rate) / n for rate, n in arms)),
        )


def test_intervals_have_zero_width_when_all_outcomes_are_equal(table):
    clients = table(SCORED_CLIENTS, ("a", 1, 1, 0.5), ("b", 1, 1, 0.4))
    assert conversion_interval(clients).collect() == [(1, 2, 1.0, 1.0, 1.0)]
    assert uplift_at_k_interval(clients, [1]).collect() == [(1.0, 2, 1.0, 1.0, 1.0)]
    assert uplift_at_k_interval(clients.limit(0), [1]).isEmpty()
