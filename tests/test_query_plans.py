"""Tests that physical query plans scale to a large, skewed purchase log."""

import re
from itertools import pairwise

from pyspark.sql import functions as F

from basketlift import Campaign
from basketlift.operators.purchase_features import LIFETIME_FEATURES
from basketlift.operators.purchase_lines import with_product_attributes
from basketlift.operators.purchase_state import PurchaseState
from basketlift.plans import features, ranking
from basketlift.sources.bucketed import KeySelection
from basketlift.streaming.runner import look_up

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "collect_set",
    "collect_list",
    "percentile(",
)


def find_purchase_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "purchases.parquet" in line
    ]


def get_scanned_columns(scan: str) -> set[str]:
    return set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]))


def test_features_push_down_cutoff_and_avoid_unscalable_operators(
    spark, odd_dir, plan_of
):
    plan = plan_of(Campaign(spark, odd_dir).purchase_features(LIFETIME_FEATURES))
    scans = find_purchase_scans(plan)
    assert not [
        name
        for name in (*UNSCALABLE_OPERATORS, "Expand", "SinglePartition")
        if name in plan
    ]
    assert all("LessThan(transaction_datetime" in scan for scan in scans)
    extra_columns = [
        get_scanned_columns(scan) - {"client_id", "transaction_datetime"}
        for scan in scans
    ]
    assert sorted(map(len, extra_columns)) == [1, 1, 1, 8]


def test_feature_subset_prunes_unused_columns(spark, odd_dir, plan_of):
    plan = plan_of(Campaign(spark, odd_dir).purchase_features(["total_spent"]))
    (scan,) = find_purchase_scans(plan)
    assert get_scanned_columns(scan) == {
        "client_id",
        "transaction_datetime",
        "purchase_sum",
    }
    assert "Join" not in plan
    assert plan.count("Exchange") == 1


def test_distinct_product_count_does_not_scan_products(spark, odd_dir, plan_of):
    plan = plan_of(Campaign(spark, odd_dir).purchase_features(["unique_product_cnt"]))
    assert "products.parquet" not in plan
    assert plan.count("Exchange") == 3


def test_products_are_broadcast_only_below_threshold(
    spark, odd_dir, plan_of, spark_settings
):
    assert "BroadcastHashJoin" in plan_of(
        features.enriched_purchase_lines(spark, odd_dir)
    )
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": 100}):
        assert "Broadcast" not in plan_of(
            features.enriched_purchase_lines(spark, odd_dir)
        )


def test_recomputing_client_subset_scans_once_and_filters_before_shuffle(
    spark, odd_dir, table, tmp_path, plan_of
):
    campaign = Campaign(spark, odd_dir)
    state = PurchaseState(spark, str(tmp_path), campaign.cutoff, [7])
    for version in (0, 1):
        state.add(state.tally(campaign.raw.purchases), version)
    selection = KeySelection(
        F.broadcast(table("client_id string", ("house",))), buckets=[0, 1]
    )
    operators = re.findall(
        r"LeftSemi|Exchange hash|FileScan", plan_of(state.clients(None, selection))
    )
    scan_parents = [
        parent for parent, child in pairwise(operators) if child == "FileScan"
    ]
    assert scan_parents == ["LeftSemi"]


def test_hot_key_sketches_are_merged_in_two_stages(spark, odd_dir, plan_of):
    plan = plan_of(features.approx_distinct_counts(spark, odd_dir))
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert [re.sub(r"#\d+", "", keys) for keys in shuffles] == [
        "client_id",
        "client_id, merge_group",
    ]


def test_product_join_splits_skewed_partition_when_broadcast_is_disabled(
    spark, plan_of, spark_settings
):
    skewed_product_id = F.expr("string(if(id % 3 = 0, 0, id % 999)) AS product_id")
    lines = spark.range(60_000, numPartitions=8).select(
        skewed_product_id, F.expr("md5(string(id))")
    )
    products = spark.range(999).selectExpr("string(id) AS product_id", "'A' AS level_1")
    skew_join_config = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with spark_settings(skew_join_config):
        enriched = with_product_attributes(lines, products)
        assert len(enriched.toArrow()) == 60_000
    assert "skew=true" in plan_of(enriched)


def test_batch_lookup_semi_joins_large_table_before_shuffle(spark, table, plan_of):
    clients = spark.range(10**9).selectExpr("string(id) AS client_id", "id % 90 AS age")
    operators = re.findall(
        r"Exchange hash|LeftSemi|Range",
        plan_of(look_up(table("client_id string", ("7",)), clients)),
    )
    assert operators[-2:] == ["LeftSemi", "Range"]


def test_qini_curve_avoids_single_partition(spark, odd_dir, plan_of):
    plan = plan_of(ranking.qini_curve(spark, odd_dir))
    assert not [
        name for name in (*UNSCALABLE_OPERATORS, "SinglePartition") if name in plan
    ]
