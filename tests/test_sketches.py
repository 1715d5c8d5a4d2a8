"""Tests that the approximate operators stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from basketlift.operators import sketches
from basketlift.operators.segments import SEGMENTS
from basketlift.plans import features, ranking
from basketlift.plans.features_sql import PURCHASE_FEATURES
from basketlift.sources.schemas import SCORED_CLIENTS
from tests.comparing import run_sql
from tests.odd_tables import CUTOFF


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_client(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.set_index("client_id").sort_index()


def assert_rank_near(
    values: pd.Series, estimate: float, quantile: float, relative_error: float
) -> None:
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1


def test_distinct_counts_are_within_tolerance_and_zeros_are_exact(spark, data_dir):
    estimates = index_by_client(
        features.approx_distinct_counts(spark, data_dir).toPandas()
    )
    exact = index_by_client(run_sql(PURCHASE_FEATURES, data_dir).to_pandas())[
        estimates.columns
    ]
    assert estimates.rows_cnt.equals(exact.rows_cnt)
    assert ((estimates - exact).abs() <= np.maximum(0.05 * exact, 1)).all(axis=None)
    assert (estimates == 0).equals(exact == 0)


def test_hot_key_estimates_ignore_duplicates_and_row_order(spark):
    lines = spark.range(50_000, numPartitions=1).selectExpr(
        "'house' AS client_id",
        "TIMESTAMP_NTZ '2024-04-01' AS transaction_datetime",
        "string(id) AS transaction_id",
        "string(id % 700) AS product_id",
        "'' AS store_id",
    )
    baseline, with_duplicates = (
        sketches.approx_distinct_counts(df, CUTOFF, [7]).drop("rows_cnt").first()
        for df in (lines, lines.union(lines).repartition(5))
    )
    assert baseline == with_duplicates
    assert (baseline.transaction_cnt, baseline.unique_store_cnt) == (
        pytest.approx(50_000, rel=0.05),
        1,
    )


def test_segments_match_returned_thresholds(spark, data_dir):
    actual = index_by_client(
        features.approx_quantile_segments(spark, data_dir).toPandas()
    )
    exact = index_by_client(run_sql(PURCHASE_FEATURES, data_dir).to_pandas())
    for segment, measure in SEGMENTS.items():
        (threshold,) = actual[features.THRESHOLD_COLUMNS[segment]].unique()
        assert actual[measure].equals(exact[measure].round(2))
        assert_rank_near(actual[measure], threshold, 0.75, 0.001)
        assert (actual[segment] == (actual[measure] >= threshold)).all()


@pytest.mark.parametrize("n_rows", [0, 2])
def test_profile_handles_empty_and_all_null_columns(table, n_rows):
    profile = sketches.approx_profile(
        table("name string, x double", *[(None, None)] * n_rows)
    )
    assert profile.collect() == [
        (name, 0, n_rows, 0, *[None] * 5) for name in ("name", "x")
    ]


def test_qini_points_are_exact_at_their_thresholds(spark, data_dir):
    scored = pd.read_parquet(f"{data_dir}/scored_clients.parquet").dropna(
        subset="score"
    )
    points = sorted(ranking.approx_qini_curve(spark, data_dir).collect())
    assert [row.point for row in points] == list(range(1, 101))
    assert points[-1].threshold == scored.score.min()
    for row in points:
        assert_rank_near(-scored.score, -row.threshold, row.point / 100, 0.001)
        top = scored[scored.score >= row.threshold]
        treated = top.target[top.treatment_flg == 1]
        control = top.target[top.treatment_flg == 0]
        qini = (
            treated.sum() - control.sum() * len(treated) / len(control)
            if len(control)
            else 0
        )
        assert row[2:] == pytest.approx(
            (len(treated), len(control), len(top) / len(scored), qini)
        )


def test_qini_curve_is_empty_when_all_scores_are_null(table):
    assert sketches.approx_qini_curve(
        table(SCORED_CLIENTS, ("a", 1, 1, None))
    ).isEmpty()
