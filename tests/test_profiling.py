"""Edge cases for profiles, distributions and correlations: empty tables, constants, nulls and unusual column names."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlift.operators import audits, profiling
from basketlift.operators.correlation import correlation_matrix
from basketlift.operators.distributions import ColumnDistributions, describe


@pytest.fixture
def empty(table):
    return table("name string, x double")


def test_duplicate_count_treats_nulls_as_equal_and_empty_strings_as_values(table):
    df = table(
        "`a.b` string, `count` double",
        *[(None, 0.0)] * 2,
        (None, -0.0),
        ("", None),
        (" ", 1.0)
    )
    assert profiling.table_overview({"t": df}).collect() == [("t", 5, 2, 2, 4)]
    assert sorted(profiling.data_dictionary({"t": df}).collect()) == [
        ("t", "a.b", 1, "string", 3, 2),
        ("t", "count", 2, "double", 1, 2),
    ]


def test_reports_list_columns_of_empty_table(empty):
    assert profiling.table_overview({"t": empty}).collect() == [("t", 0, 2, 0, 0)]
    assert [row[-2:] for row in profiling.data_dictionary({"t": empty}).collect()] == [
        (0, 0),
        (0, 0),
    ]
    assert profiling.missing_report(empty).collect() == [
        ("name", 0, None, None, 1),
        ("x", 0, None, None, 2),
    ]
    assert profiling.find_constant_columns(empty).collect() == [("all", "x", True)]
    assert sorted(describe(empty).collect()) == [
        ("name", 0, 0, *[None] * 9),
        ("x", 0, *[None] * 10),
    ]
    assert correlation_matrix(empty, ["x"]).collect() == [("x", "x", 0, None)]
    assert audits.key_coverage(
        {"a": empty, "b": empty}, "name", [("a", "b")]
    ).collect() == [("a_to_b", 0, 0, 0, 0, 0)]


def test_distributions_of_empty_table_are_empty(empty):
    distributions = ColumnDistributions(empty, ["x"])
    assert (
        distributions.histogram().isEmpty()
        and distributions.density().isEmpty()
        and distributions.box_stats().isEmpty()
    )


def test_missing_percentages_round_half_to_even(spark):
    df = spark.range(32).selectExpr(
        "nullif(id, 0) AS one", "if(id < 3, NULL, id) AS three"
    )
    report_df = profiling.missing_report(df).select(
        "position", "feature", "missing_pct"
    )
    assert report_df.collect() == [(1, "three", 9.38), (2, "one", 3.12)]


def test_constant_column_check_treats_null_as_distinct_value(table):
    schema = "part string, same double, gap int, void double, huge bigint"
    df = table(schema, ("a", 0.1, 1, None, 2**60), ("b", 0.1, None, None, 2**60 + 1))
    scopes = {"all": F.lit(True), "a": F.col("part") == "a", "none": F.lit(False)}
    report = profiling.find_constant_columns(df, scopes).collect()
    assert len(report) == 12
    assert {(row.scope, row.feature) for row in report if not row.is_constant} == {
        ("all", "gap"),
        ("all", "huge"),
    }


def test_get_first_rows_skips_missing_columns(spark):
    df = spark.range(100, numPartitions=4)
    assert profiling.get_first_rows(
        df, [-F.col("id")], ["absent", "id"], 2
    ).collect() == [(1, 99), (2, 98)]


def test_summary_is_numerically_stable_and_includes_all_null_groups(table):
    large_rows = [(1, 1e12 + x) for x in (1, 2, 3, 10)]
    df = table(
        "arm int, x double", *large_rows, (1, np.nan), (0, None), (2, 0.1), (None, 5)
    )
    null_stats, large_stats, singleton_stats = sorted(
        ColumnDistributions(df, ["x"], by=["arm"]).summary().collect()
    )
    assert null_stats == ("x", 0, 0, *[None] * 7)
    assert (large_stats.mean, large_stats.std, large_stats.p75) == (
        1e12 + 4,
        pytest.approx(np.std([1, 2, 3, 10], ddof=1)),
        1e12 + 4.75,
    )
    assert singleton_stats == ("x", 2, 1, 0.1, None, *[0.1] * 5)


@pytest.mark.parametrize("bins", [None, 7])
def test_histogram_matches_numpy(table, bins):
    values = np.random.default_rng(1).lognormal(size=500)
    histogram = (
        ColumnDistributions(table("x double", *zip(values)), ["x"])
        .histogram(bins)
        .toPandas()
        .sort_values("bin")
    )
    counts, edges = np.histogram(values, bins or "auto")
    assert histogram["count"].tolist() == counts.tolist()
    assert histogram.bin_end.to_numpy() == pytest.approx(edges[1:])


def test_constant_column_has_one_bin_and_no_density(table):
    distributions = ColumnDistributions(table("x double", (3.0,), (3.0,)), ["x"])
    assert distributions.histogram().collect() == [("x", 0, 2.5, 3.5, 2)]
    assert distributions.density().isEmpty()


def test_density_matches_exact_kde_in_tails(table):
    values = np.append(np.random.default_rng(2).normal(size=2000), 500)
    kde = (
        ColumnDistributions(table("x double", *zip(values)), ["x"])
        .density()
        .toPandas()
        .sort_values("point")
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    distances = (
        np.linspace(values.min(), values.max(), 200)[:, None] - values
    ) / bandwidth
    expected = np.exp(-(distances**2) / 2).mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)
    assert (expected < 1e-100).any()
    np.testing.assert_allclose(
        kde.density, np.where(expected < 1e-100, 0, expected), rtol=1e-9
    )


def test_box_plot_whiskers_are_clamped_to_quartiles(table):
    box = (
        ColumnDistributions(table("x double", (0,), (0,), (0,), (100,)), ["x"])
        .box_stats()
        .first()
    )
    assert (
        box.q3,
        box.whisker_high,
        box.outliers_high,
        box.whisker_low,
        box.outliers_low,
    ) == (25, 25, 1, 0, 0)


def test_correlations_use_pairwise_complete_rows(table):
    df = table(
        "x double, y int, z double",
        (1, 6, 0.1),
        (2, 4, 0.1),
        (3, 2, 0.1),
        (9, None, 0.7),
    ).repartition(3)
    actual = {
        (a, b): (n, corr)
        for a, b, n, corr in correlation_matrix(df, ["x", "y", "z"]).collect()
    }
    assert len(actual) == 9
    assert actual["x", "y"] == actual["y", "x"] == (3, pytest.approx(-1))
    assert actual["y", "z"] == (3, None)
    assert actual["z", "z"] == (4, 1)
