"""Write the feature store, its train and test splits, and snapshots for backtesting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.campaign import Campaign
from basketlift.functions.columns import or_zero
from basketlift.functions.dates import wall_clock
from basketlift.functions.frames import collect_small, union_all
from basketlift.operators.backfill import feature_snapshots
from basketlift.operators.feature_store import SPLITS, filter_split
from basketlift.settings import DEFAULT_SETTINGS, Settings
from basketlift.sources.files import join_path
from basketlift.sources.sinks import write_parquet, write_tables
from basketlift.sources.staging import resolve_published_path

FULL = "full"
SNAPSHOTS = "feature_snapshots"


def features_path(feature_dir: str, split: str = FULL) -> str:
    """Return the path of the full feature store ('full') or one of its splits ('train', 'test')."""
    return join_path(feature_dir, _table_name(split))


def read_features(
    spark: SparkSession,
    feature_dir: str,
    split: str = FULL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Read a stored feature table and map its columns to the standard names."""
    return settings.columns.to_standard(
        spark.read.parquet(
            resolve_published_path(spark, features_path(feature_dir, split))
        )
    )


def write_features(
    features_df: DataFrame,
    feature_dir: str,
    split: str = FULL,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write a feature table with the configured column names and return the written rows with the standard names."""
    column_mapping = settings.columns
    return column_mapping.to_standard(
        write_parquet(
            column_mapping.to_own(features_df), features_path(feature_dir, split)
        )
    )


def build_feature_store(campaign: Campaign, feature_dir: str) -> DataFrame:
    """Write and return `full_features`. Invalid input fails the job before any existing table is modified."""
    return write_features(
        campaign.feature_store(), feature_dir, FULL, campaign.settings
    )


def split_feature_store(
    spark: SparkSession, feature_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write `train_features` and `test_features` from the stored table, and return control totals for each split."""
    split_dfs = write_splits(
        read_features(spark, feature_dir, FULL, settings), feature_dir, settings
    )
    return union_all(
        df.agg(
            F.lit(split).alias("dataset_split"),
            F.count("*").alias("n_rows"),
            F.lit(len(df.columns)).alias("n_cols"),
            or_zero(F.sum("treatment_flg")).alias("treated"),
            or_zero(F.sum("target")).alias("positives"),
            F.count_if(F.col("rows_cnt") > 0).alias("with_history"),
            or_zero(F.sum("total_spent")).alias("total_spent"),
            F.avg("alcohol_share").alias("mean_alcohol_share"),
        )
        for split, df in split_dfs.items()
    )


def write_splits(
    features_df: DataFrame, feature_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> dict[str, DataFrame]:
    """Atomically write the train and test splits and return the written DataFrames keyed by split."""
    tables = {
        _table_name(split): settings.columns.to_own(filter_split(features_df, split))
        for split in SPLITS
    }
    written = write_tables(features_df.sparkSession, feature_dir, parquet=tables)
    return {
        split: settings.columns.to_standard(written[_table_name(split)])
        for split in SPLITS
    }


def backfill_features(
    campaign: Campaign, cutoffs: Sequence[datetime], feature_dir: str
) -> DataFrame:
    """Write and return one snapshot per cutoff, partitioned by `as_of`. Other partitions are left unchanged."""
    column_mapping = campaign.settings.columns
    path = join_path(feature_dir, SNAPSHOTS)
    purchases = (
        campaign.raw.purchases_until(max(cutoffs))
        if cutoffs
        else campaign.raw.purchases
    )
    snapshots = column_mapping.to_own(feature_snapshots(purchases, cutoffs))
    snapshots.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("as_of").parquet(path)

    # Dynamic partition overwrite skips empty partitions, so overwrite them explicitly to clear stale snapshots.
    non_empty_cutoffs = {
        row.as_of
        for row in collect_small(snapshots.select("as_of").distinct(), "cutoffs")
    }
    for cutoff in set(cutoffs) - non_empty_cutoffs:
        partition_value = f"{cutoff:%Y-%m-%d %H:%M:%S.%f}".rstrip("0").rstrip(".")
        write_parquet(
            snapshots.drop("as_of").limit(0),
            join_path(path, f"as_of={quote(partition_value, safe=' ')}"),
        )

    stored_df = (
        campaign.spark.read.schema(snapshots.schema)
        .parquet(path)
        .to(snapshots.schema.toNullable())
    )
    return column_mapping.to_standard(
        stored_df.filter(F.col("as_of").isin(*map(wall_clock, cutoffs)))
    )


def _table_name(split: str) -> str:
    return f"{split}_features"
