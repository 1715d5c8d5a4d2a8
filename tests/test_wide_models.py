"""Test that models with high-cardinality categories converge to the exact optimum, using joins rather than literals."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlift import Campaign, Settings, session
from basketlift.cli import main
from basketlift.errors import UnusableArmError
from basketlift.jobs.features import write_splits
from basketlift.jobs.modelling import train_and_score
from basketlift.models import category_weights, newton
from basketlift.models.saved import load_model
from basketlift.models.wide import WideUpliftModel
from basketlift.operators.favourites import FAVOURITE_COLUMNS, compute_favourites
from basketlift.plans import modelling
from basketlift.plans.modelling_sql import (
    FAVOURITE_CATEGORIES,
    FEATURE_STORE_WITH_FAVOURITES,
)
from tests import brute_force
from tests.comparing import assert_same_rows, read_csv_folder, run_sql

CLIENTS_SCHEMA = "client_id string, treatment_flg int, target int, age double, shop string, item string"


def test_job_scores_match_reference_implementation(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(modelling, "new_folder", lambda *_: str(tmp_path))
    actual = (
        modelling.wide_category_uplift_job(spark, sample_dir)
        .toPandas()
        .set_index("client_id")
        .sort_index()
    )
    (_, test), (_, train) = (
        run_sql(FEATURE_STORE_WITH_FAVOURITES, sample_dir)
        .to_pandas()
        .groupby("dataset_split")
    )
    errors = (actual.uplift_score - brute_force.uplift_scores(train, test)).abs()
    assert errors.notna().all() and errors.mean() < 1e-3 and errors.max() < 1e-2

    test = test.set_index("client_id").sort_index()
    assert actual[list(FAVOURITE_COLUMNS)].equals(test[list(FAVOURITE_COLUMNS)])
    for arm, unseen_column in [(1, "unseen_treated"), (0, "unseen_control")]:
        unseen = sum(
            ~test[category].isin(train[category][train.treatment_flg == arm])
            for category in FAVOURITE_COLUMNS
        )
        assert actual[unseen_column].tolist() == unseen.tolist()

    dir_args = [
        f"--feature-dir={tmp_path}",
        f"--model-dir={tmp_path}/models",
        f"--output-dir={tmp_path}/later",
    ]
    assert main(["score", *dir_args]) == 0
    for output_dir in (tmp_path, tmp_path / "later"):
        submission = (
            read_csv_folder(output_dir / "submission")
            .set_index("client_id")
            .sort_index()
        )
        assert submission.uplift_score.to_dict() == pytest.approx(
            actual.uplift_score.to_dict(), abs=1e-12
        )


def test_favourites_match_reference_sql_on_edge_cases(spark, odd_dir):
    campaign = Campaign(spark, odd_dir)
    actual_df = compute_favourites(
        campaign.raw.purchases, campaign.catalogue, campaign.cutoff
    )
    assert_same_rows(actual_df, run_sql(FAVOURITE_CATEGORIES, odd_dir))
    assert compute_favourites(
        campaign.raw.purchases, campaign.catalogue, datetime(2000, 1, 1)
    ).isEmpty()


def test_weights_match_reference_for_nested_categories_and_edge_case_values(
    table, monkeypatch
):
    monkeypatch.setattr(category_weights, "TOLERANCE", 1e-10)
    rng = np.random.default_rng(0)
    shops = ["a", "A", "a ", "", "it's", None]
    items = rng.integers(0, 18, 300)
    rows = [
        (f"c{n}", n % 2, int(rng.random() < i / 18), n % 50, shops[i % 6], f"{i}")
        for n, i in enumerate(items)
    ]
    clients = table(CLIENTS_SCHEMA, *rows).coalesce(1)
    model = WideUpliftModel.fit(clients, ["shop", "item"], c=0.1)
    expected = brute_force.fit_logistic_regression(
        clients.where("treatment_flg = 1").fillna("missing").toPandas(), c=0.1
    )
    wide_weights = {
        f"{row.category}={row.value}": row.treated_weight
        for row in model.weights.collect()
    }
    narrow_weights = {
        "intercept": model.narrow.treated.intercept
    } | model.narrow.treated.weights
    assert narrow_weights | wide_weights == pytest.approx(expected.to_dict(), abs=1e-4)


def test_fits_saves_and_scores_with_200k_distinct_values(
    spark, table, tmp_path, plan_of, spark_settings
):
    clients = spark.range(600_000, numPartitions=4).selectExpr(
        "string(id) AS client_id",
        "int(id < 400000) AS treatment_flg",
        "int(pmod(hash(id), 100) < if(id % 2 = 0, 80, 30)) AS target",
        "double(id % 7) AS age",
        "concat('shop ', id % 200000) AS shop",
    )
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        WideUpliftModel.fit(clients, ["shop"], stored=True).save(
            spark, f"{tmp_path}/models"
        )
        model = load_model(spark, f"{tmp_path}/models")
        scored = model.transform(clients.where("treatment_flg = 1"))
        assert "Broadcast" not in (plan := plan_of(scored)) and len(plan) < 10_000

    # At the optimum, each weight equals the sum of its rows' residuals.
    residuals = scored.groupBy(F.col("shop").alias("value")).agg(
        F.expr("sum(target - p_treated) AS residual")
    )
    error_stats = residuals.join(model.weights, "value").selectExpr(
        "count(*)", "max(abs(residual - treated_weight))"
    )
    assert tuple(error_stats.first()) == (200_000, pytest.approx(0, abs=0.01))

    unseen_df = table(
        "client_id string, age double, shop string", ("new", 3, "no such shop")
    )
    (wide,), (narrow,) = (
        model.transform(unseen_df).collect(),
        model.narrow.transform(unseen_df).collect(),
    )
    assert (wide.unseen_treated, wide.unseen_control, wide.uplift_score) == (
        1,
        1,
        narrow.uplift_score,
    )


def test_training_job_reads_wide_categories_from_settings_and_recovers_from_executor_data_loss(
    spark, tmp_path, monkeypatch, lose_executor_data
):
    feature_store = spark.range(3000, numPartitions=1).selectExpr(
        "string(id) AS client_id",
        "int(id % 2) AS treatment_flg",
        "int(pmod(hash(id), 10) < id % 7) AS target",
        "if(id < 2800, 'train', 'test') AS dataset_split",
        "id % 77 AS postcode",
    )
    original_descend = newton.descend
    monkeypatch.setattr(
        newton, "descend", lambda *args: lose_executor_data() or original_descend(*args)
    )
    monkeypatch.setattr(session, "MAX_CONCURRENT_ACTIONS", 1)
    write_splits(feature_store, str(tmp_path))
    result = train_and_score(
        spark,
        str(tmp_path),
        str(tmp_path),
        Settings.from_toml("wide_categories=['postcode']"),
    )
    (_, test), (_, train) = (
        feature_store.toPandas().astype({"postcode": str}).groupby("dataset_split")
    )
    expected = brute_force.uplift_scores(train, test).to_dict()
    assert dict(result.submission.collect()) == pytest.approx(expected, abs=2e-3)


def test_fit_rejects_single_class_arm(table):
    rows = [(f"c{n}", n % 2, int(n % 4 == 0), 30, "a", "b") for n in range(8)]
    with pytest.raises(UnusableArmError, match="'treatment_flg': 1"):
        WideUpliftModel.fit(table(CLIENTS_SCHEMA, *rows), ["shop", "item"])
