"""Tests that large tables are split into bounded-size partitions and give the same results as small tables."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from basketlift import Campaign, Settings
from basketlift.functions import workload
from basketlift.jobs.late_purchases import PurchaseFeatureTable
from basketlift.operators import tallies
from basketlift.operators.favourites import compute_favourites
from basketlift.operators.profiling import table_overview
from basketlift.operators.purchase_features import LIFETIME_FEATURES, purchase_features
from basketlift.operators.purchase_state import PurchaseState
from basketlift.sources import schemas, sinks
from basketlift.sources.tables import RawTables

CUTOFF = datetime(2024, 4, 1)


@pytest.fixture
def lines(spark):
    """Return synthetic purchases with nulls, ties, unmatched products and a hot key holding a third of the rows."""
    column_exprs = {
        "client_id": "CASE WHEN id % 3 = 0 THEN 'house' WHEN id % 50 != 1 THEN string(id % 200) END",
        "transaction_id": "nullif(id % 701, 0)",
        "transaction_datetime": "timestampadd(DAY, int(id % 95), TIMESTAMP_NTZ '2024-01-01 12:00:00')",
        "store_id": "if(id % 200 = 5, NULL, nullif(id % 7, 0))",
        "product_id": "if(id % 200 IN (5, 7), NULL, nullif(pmod(hash(id), 60), 0))",
    }
    columns = [
        F.expr(column_exprs.get(field.name, "id % 9"))
        .cast(field.dataType)
        .alias(field.name)
        for field in schemas.PURCHASES
    ]
    return spark.range(4000, numPartitions=2).select(*columns)


@pytest.fixture
def products(spark):
    attributes = [
        "string(nullif(id % 4, 0)) AS level_1",
        "int(id % 2) AS is_own_trademark",
        "0 AS is_alcohol",
    ]
    return spark.range(50).selectExpr(
        "string(id) AS product_id", "string(nullif(id % 6, 0)) AS brand_id", *attributes
    )


@pytest.fixture
def shrink_tasks(monkeypatch):
    """Return a callable that lowers `ROWS_PER_TASK` so a few thousand rows count as a large table."""
    return lambda: monkeypatch.setattr(workload, "ROWS_PER_TASK", 200)


def get_repartition_counts(plan: str) -> list[int]:
    return [
        int(n_partitions)
        for n_partitions in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)
    ]


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_large_partition_round_trips_through_multiple_csv_files(
    lines, spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "CELLS_PER_CSV_FILE", 1000 * len(lines.columns))
    multiline_df = lines.withColumn(
        "store_id", F.concat("store_id", F.lit("\nrear"))
    ).coalesce(1)
    sinks.write_csv(multiline_df, f"{tmp_path}/purchases.csv")
    assert len(list(tmp_path.glob("purchases.csv/*.csv"))) == 4
    actual_df = RawTables(spark, str(tmp_path), Settings(multiline_csv=True)).purchases
    assert sorted(actual_df.collect(), key=repr) == sorted(
        multiline_df.collect(), key=repr
    )


def test_duplicate_count_is_exact_and_partitions_scale_with_table_size(
    spark, shrink_tasks, plan_of
):
    shrink_tasks()
    column_exprs = [
        "if(id < 3000, NULL, id % 2500) AS a",
        "if(id % 2 = 0, 0D, -0D) AS b",
        "map('k', 1) AS c",
    ]
    overview_df = table_overview(
        {"t": spark.range(8000, numPartitions=2).selectExpr(*column_exprs)}
    )
    assert get_repartition_counts(plan_of(overview_df))[0] >= 35
    assert overview_df.collect() == [("t", 8000, 3, 8000 - 2501, 3000)]


def test_favourites_on_large_input_repartition_once_and_match_pandas_mode(
    lines, products, shrink_tasks, plan_of
):
    history_df = lines.where(
        "client_id IS NOT NULL AND transaction_datetime < TIMESTAMP_NTZ '2024-04-01 00:00:00'"
    )
    joined_pdf = history_df.join(products, "product_id", "left").toPandas()
    expected = [
        (
            client_id,
            *(
                min(group[name].mode(), default=None)
                for name in ("store_id", "product_id", "brand_id")
            ),
        )
        for client_id, group in joined_pdf.dropna(
            subset=["store_id", "product_id"], how="all"
        ).groupby("client_id")
    ]
    assert collect_sorted(compute_favourites(lines, products, CUTOFF)) == expected
    shrink_tasks()
    actual_df = compute_favourites(lines, products, CUTOFF)
    assert len(get_repartition_counts(plan_of(actual_df))) == 1
    assert collect_sorted(actual_df) == expected


def test_features_on_large_input_repartition_by_client_with_same_results(
    lines, products, shrink_tasks, plan_of
):
    expected = collect_sorted(
        purchase_features(lines, products, CUTOFF, names=LIFETIME_FEATURES)
    )
    shrink_tasks()
    assert (
        workload.estimate_workload(
            lines.dropna(subset="client_id"), "client_id"
        ).crowded.count("house")
        == 1
    )
    actual_df = purchase_features(lines, products, CUTOFF, names=LIFETIME_FEATURES)
    assert len(get_repartition_counts(plan_of(actual_df))) == 1
    assert collect_sorted(actual_df) == expected


def test_large_state_is_written_without_sorting_by_client(
    lines, spark, tmp_path, shrink_tasks, plan_of, monkeypatch
):
    plans, write_parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(plan_of(writer._df))
        or write_parquet(writer, path),
    )
    shrink_tasks()
    state = PurchaseState(spark, str(tmp_path), CUTOFF, [7])
    state.add(state.tally(lines), 0)
    (plan,) = plans
    (sort_node,) = re.findall(r"Sort \[.*", plan)
    assert "client_id" not in sort_node and len(get_repartition_counts(plan)) == 1


def test_large_batches_merge_by_client_and_match_full_rebuild(
    lines, products, spark, tmp_path, shrink_tasks, plan_of
):
    expected = collect_sorted(
        purchase_features(lines, products, CUTOFF, names=LIFETIME_FEATURES)
    )
    state = PurchaseState(spark, str(tmp_path), CUTOFF, [7])
    for version, batch_filter in enumerate(["purchase_sum < 4", "purchase_sum >= 4"]):
        state.add(state.tally(lines.where(batch_filter)), version)
    shrink_tasks()
    actual_df = state.clients(products).select("client_id", *LIFETIME_FEATURES)
    assert len(get_repartition_counts(plan_of(actual_df))) == 4
    assert collect_sorted(actual_df) == expected


def count_category_shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning\(.*level_1", plan))


def test_stored_features_avoid_category_shuffle(
    lines, products, spark, tmp_path, plan_of, monkeypatch
):
    plans, write_parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(plan_of(writer._df))
        or write_parquet(writer, path),
    )
    input_tables = {"purchases": lines.where("purchase_sum < 7"), "products": products}
    campaign = Campaign(
        spark, str(tmp_path), Settings(cutoff=CUTOFF, client_buckets=2), input_tables
    )
    feature_table = PurchaseFeatureTable(campaign, str(tmp_path))
    feature_table.load_log()
    feature_table.merge("the rest", lines.where("purchase_sum >= 7"))
    assert [
        count_category_shuffles(plan) for plan in plans if "category_top1_share" in plan
    ] == [0, 0]

    monkeypatch.setattr(tallies, "MAX_CATEGORY_SUMS", 0)
    expected_df = purchase_features(lines, products, CUTOFF, names=LIFETIME_FEATURES)
    assert collect_sorted(
        feature_table.read().select("client_id", *LIFETIME_FEATURES)
    ) == collect_sorted(expected_df)


@pytest.mark.parametrize("most_sums, n_shuffles", [(3, 0), (2, 1)])
def test_low_cardinality_categories_avoid_extra_shuffle(
    lines, products, plan_of, monkeypatch, most_sums, n_shuffles
):
    monkeypatch.setattr(tallies, "MAX_CATEGORY_SUMS", most_sums)
    history_df = lines.where(
        "client_id IS NOT NULL AND transaction_datetime < TIMESTAMP_NTZ '2024-04-01 00:00:00'"
    )
    joined_pdf = history_df.join(products, "product_id", "left").toPandas()
    expected = [
        (
            client_id,
            (
                max(categories.value_counts()) / len(categories)
                if categories.count()
                else None
            ),
        )
        for client_id, categories in joined_pdf.groupby("client_id")["level_1"]
    ]
    actual_df = purchase_features(
        lines, products, CUTOFF, names=["category_top1_share"]
    )
    assert count_category_shuffles(plan_of(actual_df)) == n_shuffles
    assert collect_sorted(actual_df) == expected and None in dict(expected).values()
