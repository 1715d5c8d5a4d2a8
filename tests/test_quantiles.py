"""Tests that compare distributed exact quantiles with NumPy."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlift.functions.frames import create_literal_table
from basketlift.operators import quantiles
from basketlift.operators.quantiles import exact_quantiles

LEVELS = [0, 0.01, 0.25, 0.5, 0.75, 0.999, 1]


def assert_matches_numpy(spark, groups: dict[str, list[float]]) -> None:
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    result = exact_quantiles(
        create_literal_table(spark, rows, "name string, value double"), ["name"], LEVELS
    )
    assert result.keys() == {(name,) for name in groups}
    for name, values in groups.items():
        assert result[(name,)].count == len(values)
        for level, actual in zip(LEVELS, result[(name,)].values):
            lower, upper = (
                np.quantile(values, level, method=method)
                for method in ("lower", "higher")
            )
            assert actual == lower + (upper - lower) * (
                level * (len(values) - 1) % 1
            ), (name, level)


def test_pathological_distributions_converge_within_five_passes(spark, monkeypatch):
    rng = np.random.default_rng(0)
    passes = []
    run_pass = quantiles._buckets_holding
    monkeypatch.setattr(
        quantiles, "_buckets_holding", lambda *args: passes.append(1) or run_pass(*args)
    )
    groups = {
        "interpolated": [1, 2, 3, 10],
        "single": [4.2],
        "a third tied": [*rng.lognormal(5, 2, 2000), *[150.0] * 1000],
        "both signs": [*rng.normal(size=2000), 0.0, -0.0],
        "neighbouring doubles": 1 + np.arange(3000) * np.finfo(float).eps,
        "nested clusters": 1e9 + 10 ** rng.uniform(-7, 5, 3000),
        "all magnitudes": 10 ** rng.uniform(-320, 308, 1000)
        * rng.choice([-1, 1], 1000),
    }
    assert_matches_numpy(spark, groups)
    assert 2 < len(passes) <= 5


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=40),
        min_size=10,
        max_size=20,
    )
)
def test_arbitrary_values_match_numpy(spark, samples):
    assert_matches_numpy(
        spark, {str(index): values for index, values in enumerate(samples)}
    )


def test_weights_act_as_frequencies_and_missing_values_are_ignored(table):
    rows = [
        ("a", 1.0, 3 * 10**12),
        ("a", 2.0, 10**12),
        ("a", None, 9),
        ("a", float("nan"), 9),
        ("b", None, 1),
    ]
    result = exact_quantiles(
        table("name string, value double, weight bigint", *rows, (None, 5.0, 1)),
        ["name"],
        [0.75],
    )
    assert result == {("a",): (4 * 10**12, (pytest.approx(1.25),))}


def test_empty_input_returns_no_groups(table):
    assert exact_quantiles(table("name string, value double"), ["name"], LEVELS) == {}
