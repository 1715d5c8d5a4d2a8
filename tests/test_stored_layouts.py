"""Tests for shuffle-free joins of tables bucketed by client and for pruning of the date-partitioned purchase log."""

import re

import pytest
from pyspark.sql import functions as F

from basketlift import Campaign, ColumnNames, FileNames, Settings
from basketlift.cli import main
from basketlift.errors import InputError
from basketlift.jobs.client_tables import assemble_feature_store, store_client_tables
from basketlift.jobs.features import read_features
from basketlift.plans.features_sql import FEATURE_STORE
from basketlift.sources.sinks import CSV_DIALECT
from basketlift.sources.tables import CAMPAIGN_TABLES, RawTables
from basketlift.streaming.ingest import PurchaseCsvStream
from tests.comparing import assert_same_rows, run_sql


def test_bucketed_client_tables_join_without_shuffle_in_new_session(
    spark, odd_dir, tmp_path, plan_of
):
    column_names = ColumnNames(client_id="card no")
    raw = RawTables(spark, odd_dir)
    feature_dir = f"{tmp_path}/it's 100% mine"
    settings = Settings(column_names, client_buckets=5)
    renamed_tables = {
        role: column_names.to_own(raw.standard(role)) for role in CAMPAIGN_TABLES
    }
    store_client_tables(Campaign(spark, odd_dir, settings, renamed_tables), feature_dir)
    assert len(list(tmp_path.glob("*/client_tables/purchase_features/*.parquet"))) == 5

    new_session = spark.newSession()
    feature_store = assemble_feature_store(new_session, feature_dir, settings)
    plan = plan_of(feature_store)
    assert (
        "Exchange" not in plan
        and plan.count("Bucketed: true") == 3
        and plan.count("SortMergeJoin") == 2
    )
    assert_same_rows(feature_store, run_sql(FEATURE_STORE, odd_dir))
    assert not [
        table for table in new_session.catalog.listTables() if not table.isTemporary
    ]

    client_ids = new_session.sql(
        "SELECT * FROM VALUES ('house'), ('stranger') AS next_list (client_id)"
    )
    subset_df = assemble_feature_store(new_session, feature_dir, settings, client_ids)
    assert plan_of(subset_df).count("Exchange") == 1
    assert dict(subset_df.select("client_id", "high_value_user").collect()) == {
        "house": 1,
        "stranger": 0,
    }


def test_cli_feature_store_matches_direct_build(spark, odd_dir, tmp_path):
    with pytest.raises(InputError, match="no bucketed table"):
        assemble_feature_store(spark, str(tmp_path))
    assert (
        main(
            [
                "store-client-tables",
                f"--input-dir={odd_dir}",
                f"--feature-dir={tmp_path}",
            ]
        )
        == 0
    )
    assert main(["assemble-features", f"--feature-dir={tmp_path}"]) == 0
    assert_same_rows(
        read_features(spark, str(tmp_path)), run_sql(FEATURE_STORE, odd_dir)
    )


@pytest.fixture(scope="module")
def last_days(spark, odd_dir):
    """Return the edge-case purchase lines dated around the cutoff, plus those with a null timestamp."""
    return RawTables(spark, odd_dir).purchases.filter(
        "coalesce(transaction_datetime >= '2024-03-24', true)"
    )


def test_csv_stream_output_supports_partition_pruning(
    spark, odd_dir, last_days, tmp_path, plan_of
):
    lines = last_days.filter(
        F.expr("extract(SECOND FROM transaction_datetime) % 1 = 0")
    )
    lines.write.options(timestampNTZFormat="yyyy-MM-dd HH:mm:ss", **CSV_DIALECT).csv(
        f"{tmp_path}/landing"
    )
    PurchaseCsvStream(
        spark, f"{tmp_path}/landing", str(tmp_path)
    ).start().awaitTermination()
    campaign = Campaign(
        spark,
        odd_dir,
        Settings(files=FileNames(purchases=f"{tmp_path}/landed_purchases")),
    )
    assert (
        "purchase_date"
        not in campaign.raw.purchases.columns + campaign.past_purchases.columns
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*<= 2024-04-02",
        plan_of(campaign.purchase_features(["total_spent"])),
    )
    assert_same_rows(
        campaign.feature_store(),
        Campaign(spark, odd_dir, given={"purchases": lines}).feature_store(),
    )
