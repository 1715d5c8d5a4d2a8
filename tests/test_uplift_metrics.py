"""Tests for distributed ranking and the uplift metrics built on it."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketlift.errors import InputError, InvalidTreatmentError
from basketlift.functions import frames
from basketlift.operators import ranking, uplift_metrics
from basketlift.operators.ranking import rank_by_score
from basketlift.sources.schemas import SCORED_CLIENTS
from tests.comparing import assert_same_rows

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture
def scored(table):
    outcomes = [(1, 1), (0, 0), (1, 1), (0, 1), (1, 0), (0, 1)]
    return table(
        SCORED_CLIENTS,
        *(
            (f"c{i}", arm, target, 0.9 - i / 10)
            for i, (arm, target) in enumerate(outcomes)
        ),
    )


def test_qini_curve_and_area_under_curve(scored):
    curve = uplift_metrics.qini_curve(scored)
    assert sorted(curve.select("rank", "qini").collect()) == list(
        enumerate([0, 1, 2, 1, 0.5, 0], start=1)
    )
    assert uplift_metrics.curve_metrics(curve).collect() == [(6, 1.0, 0.75, 0.0)]


def test_arm_missing_from_top_k_has_zero_conversion_rate(scored):
    actual = uplift_metrics.uplift_at_k(scored, [0.01, 0.7, 1]).select(
        "k", "n_top", "uplift"
    )
    assert sorted(actual.collect()) == [(0.01, 1, 1.0), (0.7, 4, 0.5), (1.0, 6, 0.0)]


def test_top_audience_size_is_floor_of_floating_point_product(spark):
    clients = spark.range(100).selectExpr("id AS client_id", "1.0 AS score")
    assert uplift_metrics.select_top_audience(clients, 0.29).count() == 28


@pytest.mark.parametrize("share", [0, 30])
def test_out_of_range_share_is_rejected(scored, share):
    with pytest.raises(InputError, match="share of clients"):
        uplift_metrics.select_top_audience(scored, share)


@pytest.mark.parametrize(
    ("size", "expected"), [(0, (0, 0.0, 0.0, None)), (1, (1, 1.0, 0.0, 0.0))]
)
def test_area_is_zero_for_fewer_than_two_clients(scored, size, expected):
    assert uplift_metrics.curve_metrics(
        uplift_metrics.qini_curve(scored.limit(size))
    ).collect() == [expected]


@pytest.mark.parametrize("flag", [2, -1, 0.5, None])
def test_non_binary_treatment_values_are_rejected(scored, flag):
    invalid_df = scored.withColumn(
        "treatment_flg", F.when(F.col("client_id") == "c3", flag).otherwise(1)
    )
    with pytest.raises(InvalidTreatmentError, match=str(flag)):
        uplift_metrics.qini_curve(invalid_df)


def test_missing_scores_rank_last(table):
    df = table(
        "client_id string, score double",
        ("a", float("nan")),
        ("b", None),
        ("c", -0.0),
        ("d", 0.0),
        ("e", -1),
    )
    ranks = dict(rank_by_score(df).select("client_id", "rank").collect())
    assert ranks == {"c": 1, "d": 2, "e": 3, "a": 4, "b": 5}


@pytest.mark.parametrize(
    ("by", "row_limit"), [([], 1000), (["shop"], 1000), (["shop"], 5)]
)
def test_distributed_ranking_matches_window_and_splits_skewed_groups(
    spark, spark_settings, monkeypatch, by, row_limit
):
    monkeypatch.setattr(frames, "MAX_COLLECTED_ROWS", row_limit)
    df = spark.range(4000, numPartitions=5).selectExpr(
        "md5(string(id)) AS client_id",
        "CASE WHEN id % 10 < 7 THEN 0.5D WHEN id % 10 < 9 THEN id % 13 END AS score",
        "CASE WHEN id % 11 < 8 THEN 'big' WHEN id % 11 < 10 THEN string(id % 50) END AS shop",
        "nullif(id % 3, 1) AS amount",
    )
    checkpoints = []
    materialize = ranking.materialize
    monkeypatch.setattr(
        ranking,
        "materialize",
        lambda table: checkpoints.append(materialize(table)) or checkpoints[-1],
    )
    rank_window = Window.partitionBy(*by).orderBy(
        F.desc_nulls_last("score"), "client_id"
    )
    expected = df.withColumns(
        {
            "rank": F.row_number().over(rank_window).cast("long"),
            "population": F.count("*").over(Window.partitionBy(*by)),
            "total": F.coalesce(F.sum("amount").over(rank_window), F.lit(0)),
        }
    )
    with spark_settings(NO_COALESCE_CONFIG):
        assert_same_rows(
            rank_by_score(df, by=by, running={"total": F.col("amount")}), expected
        )
    partition_sizes = [
        row["count"] for row in checkpoints[0].groupBy("_slice").count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 4000 / 5
