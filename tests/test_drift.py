"""Tests that drift metrics match a brute-force reference and distinguish drifted features from stable ones."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from basketlift.cli import main
from basketlift.errors import InputError
from basketlift.operators.drift import drift_report
from tests.comparing import read_csv_folder
from tests.odd_tables import CUTOFF


def stability_index(old_bins, new_bins) -> float:
    counts = Counter(old_bins), Counter(new_bins)
    old, new = (
        np.array([bin_counts[key] + 0.5 for key in counts[0] | counts[1]])
        for bin_counts in counts
    )
    old, new = old / old.sum(), new / new.sum()
    return ((new - old) * np.log(new / old)).sum()


def test_numeric_drift_matches_brute_force_with_ties_negatives_and_skew(table):
    rng = np.random.default_rng(0)

    def sample_features(size: int, shift: float) -> np.ndarray:
        zero_inflated = np.where(
            rng.random(size) < 1 / 3, 0, rng.normal(shift / 2.2, 1, size)
        )
        return np.column_stack(
            [rng.normal(0, 1, size), rng.normal(9000 + shift, 1, size), zero_inflated]
        ).round(2)

    features = ["steady", "moved", "hot"]
    old = sample_features(3000, 0)
    new = sample_features(2000, 1)
    dfs = (
        table("steady double, moved double, hot double", *map(tuple, rows.tolist()))
        for rows in (old, new)
    )
    actual = {row.feature: row for row in drift_report(*dfs, features).collect()}
    for name, old_values, new_values in zip(features, np.sort(old.T), np.sort(new.T)):
        all_values = np.concatenate([old_values, new_values])
        n_below, n_at_or_below = (
            np.searchsorted(old_values, all_values, side) for side in ("left", "right")
        )
        bins = np.minimum(10 * (n_below + n_at_or_below) // 6000, 9)
        ks_statistic = np.abs(
            n_at_or_below / 3000
            - np.searchsorted(new_values, all_values, "right") / 2000
        ).max()
        out_of_range_rate = np.mean(
            (new_values < old_values[0]) | (new_values > old_values[-1])
        )
        assert actual[name][1:-1] == pytest.approx(
            (
                3000,
                2000,
                stability_index(bins[:3000], bins[3000:]),
                ks_statistic,
                out_of_range_rate,
            )
        )
    assert [actual[name].verdict for name in features] == ["stable", "refit", "watch"]


def test_handles_nulls_unseen_categories_name_collisions_and_empty_tables(table):
    schema = "side string, value double, `a.b` int"
    features = ["side", "value", "a.b"]
    old_df = table(
        schema, ("x", 1.0, None), ("x", 0.1 + 0.2, None), ("y", math.nan, None)
    )
    new_df = table(schema, ("z", 0.3, 5), (None, None, None))
    assert {
        row.feature: row[3:6]
        for row in drift_report(old_df, new_df, features).collect()
    } == {
        "side": (pytest.approx(stability_index("xxy", "z-")), None, 0.5),
        "value": (pytest.approx(stability_index("ba-", "a-")), 0.5, 0),
        "a.b": (pytest.approx(stability_index("---", "a-")), None, 0.5),
    }
    without_new_rows = drift_report(old_df, table(schema), features).select(
        "n_old", "n_new", "psi", "verdict"
    )
    assert without_new_rows.collect() == [(3, 0, None, None)] * 3
    assert drift_report(table(schema), table(schema), ["side"]).collect() == [
        ("side", 0, 0, None, None, None, None)
    ]
    with pytest.raises(InputError):
        drift_report(old_df, new_df, [])


def test_report_drift_command_sorts_features_by_descending_psi(
    spark, odd_dir, tmp_path
):
    assert (
        main(["build-features", f"--input-dir={odd_dir}", f"--feature-dir={tmp_path}"])
        == 0
    )
    dir_options = [
        f"--input-dir={odd_dir}",
        f"--feature-dir={tmp_path}",
        f"--report-dir={tmp_path}",
    ]
    assert (
        main(["report-drift", *dir_options, f"--cutoff={CUTOFF + timedelta(days=400)}"])
        == 0
    )
    report = read_csv_folder(tmp_path / "feature_drift").set_index("feature")
    assert (
        report.psi.is_monotonic_decreasing
        and report.verdict["days_since_last_purchase"] == "refit"
    )
