"""Tests that incremental merges read only the affected client buckets and match a full rebuild."""

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift import Campaign, Settings
from basketlift.jobs.late_purchases import PurchaseFeatureTable
from basketlift.operators.running_quantiles import (
    ValueCounts,
    to_weighted_values,
    write_count_deltas,
)
from basketlift.operators.segments import compute_segment_thresholds
from basketlift.sources import versioned
from basketlift.sources.bucketed import BucketedTable
from tests.comparing import assert_same_rows
from tests.odd_tables import CUTOFF


def assert_equals_rebuild(
    feature_table: PurchaseFeatureTable, campaign: Campaign, *batches: DataFrame
) -> None:
    purchases_df = campaign.raw.purchases
    for batch_df in batches:
        purchases_df = purchases_df.union(batch_df)
    rebuilt_df = Campaign(
        campaign.spark,
        campaign.raw.folder,
        campaign.settings,
        {"purchases": purchases_df},
    ).purchase_features()
    assert_same_rows(feature_table.read().drop("history_source"), rebuilt_df)
    n_clients = rebuilt_df.count()
    assert feature_table.thresholds() == [
        (name, n_clients, value)
        for name, value in compute_segment_thresholds(rebuilt_df).items()
    ]


def test_single_client_batch_reads_only_its_bucket(
    spark, sample_dir, tmp_path, metered, unreadable
):
    campaign = Campaign(spark, sample_dir, Settings(client_buckets=32))
    feature_table = PurchaseFeatureTable(campaign, str(tmp_path))
    feature_table.load_log()
    state_df = spark.read.parquet(f"{tmp_path}/merged_state/version-0000000000")
    bucket_sizes = dict(state_df.groupBy("bucket").count().collect())
    bucket = min(bucket_sizes, key=bucket_sizes.get)
    client_id = (
        state_df.filter(F.col("bucket") == bucket).agg(F.min("client_id")).first()[0]
    )
    purchases_df = campaign.raw.purchases.filter(
        F.col("client_id") == client_id
    ).withColumn("purchase_sum", F.lit(1e6))
    batch_df = spark.createDataFrame(purchases_df.toArrow(), purchases_df.schema)

    other_bucket_files = [
        path
        for path in tmp_path.glob("*/*/bucket=*/*.parquet")
        if path.parent.name != f"bucket={bucket}"
    ]
    with unreadable(other_bucket_files), metered() as metrics:
        feature_table.merge("one client", batch_df)
    stored_rows_read = metrics.rows_read - campaign.catalogue.count()
    assert (
        len(other_bucket_files) == 2 * 31
        and stored_rows_read < sum(bucket_sizes.values()) / 4
    )
    assert_equals_rebuild(feature_table, campaign, batch_df)


def test_thresholds_stay_exact_across_compaction_empty_batches_and_restarts(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "FAN_IN", 2)
    campaign = Campaign(spark, odd_dir, Settings(keep_versions=1, client_buckets=3))
    purchases_df = campaign.raw.purchases
    batches = {
        "refunds": purchases_df.filter("client_id LIKE 'c0%'").withColumn(
            "purchase_sum", -F.col("purchase_sum")
        ),
        "too late": purchases_df.filter(
            F.col("transaction_datetime").cast("date")
            > (CUTOFF + timedelta(days=1)).date()
        ),
        "new cards": purchases_df.filter("client_id LIKE 'c1%'").withColumn(
            "client_id", F.upper("client_id")
        ),
    }
    feature_table = PurchaseFeatureTable(campaign, str(tmp_path))
    for name, batch_df in batches.items():
        feature_table.merge(name, batch_df)
        feature_table = PurchaseFeatureTable(
            Campaign(spark, odd_dir, Settings(client_buckets=50)), str(tmp_path)
        )
    assert {path.name for path in tmp_path.glob("*/*/bucket=*")} == {
        "bucket=0",
        "bucket=1",
        "bucket=2",
    }
    assert_equals_rebuild(feature_table, campaign, *batches.values())


def test_feature_table_initializes_from_empty_history(spark, odd_dir, tmp_path):
    purchases_df = Campaign(spark, odd_dir).raw.purchases
    campaign = Campaign(spark, odd_dir, given={"purchases": purchases_df.limit(0)})
    feature_table = PurchaseFeatureTable(campaign, str(tmp_path))
    feature_table.load_log()
    assert feature_table.read().isEmpty() and {
        threshold[1:] for threshold in feature_table.thresholds()
    } == {(0, None)}
    feature_table.merge("everything", purchases_df)
    assert_equals_rebuild(feature_table, campaign, purchases_df)


def test_skewed_bucket_is_written_by_multiple_tasks(spark, tmp_path, spark_settings):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value"
    )
    with spark_settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "400k"}):
        BucketedTable(spark, str(tmp_path), lambda df: df, 1, "key", 16).add(
            skewed_df, 0
        )
    files_per_bucket = Counter(
        path.parent for path in Path(tmp_path).glob("*/bucket=*/*.parquet")
    )
    assert len(files_per_bucket) == 16 and max(files_per_bucket.values()) > 2


def test_quantiles_exclude_retracted_values(spark, table, tmp_path):
    rng, values, delta_dirs = random.Random(0), [], []
    for step in range(3):
        rng.shuffle(values)
        retracted, values = values[: len(values) // 2], values[len(values) // 2 :]
        inserted = [
            (rng.choice([0.0, -0.0, -3.5, 1e12, rng.gauss(500, 1)]), rng.randrange(4))
            for _ in range(333)
        ]
        values = values + inserted
        delta_dirs = [*delta_dirs, f"{tmp_path}/{step}"]
        changes = [
            (table("spend double, days int", *rows), weight)
            for rows, weight in [(inserted, 1), (retracted, -1)]
        ]
        write_count_deltas(
            [to_weighted_values(*change) for change in changes], delta_dirs[-1]
        )
        for level in (0, 0.75, 1):
            actual = ValueCounts(spark, delta_dirs).quantile(level)
            expected = np.quantile(values, level, axis=0)
            assert [
                actual[name].values[0] for name in ("spend", "days")
            ] == pytest.approx(expected, rel=1e-15)
            assert actual["spend"].count == len(values)


def test_quantile_lookup_avoids_full_scan(spark, tmp_path, metered, spark_settings):
    amounts_df = spark.range(500_000).selectExpr("1000 + id / 100 AS spend")
    with spark_settings({"spark.sql.shuffle.partitions": 1}):
        write_count_deltas([to_weighted_values(amounts_df, 1)], f"{tmp_path}/counts")
    with metered() as metrics:
        actual = ValueCounts(spark, [f"{tmp_path}/counts"]).quantile(0.75)
    assert (
        actual["spend"].values == (pytest.approx(4749.9925),)
        and metrics.rows_read < 70_000
    )
