"""Helpers for a purchase log partitioned by date, so that jobs read only the partitions they need."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.functions.columns import column
from basketlift.sources import files

DAY_COLUMN = "purchase_date"


def repartition_by_day(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Derive the date column from `timestamp_col` and rebalance by it for a date-partitioned write."""
    # Rebalancing writes one file for a low-volume day and splits a high-volume day across several tasks.
    return df.withColumn(DAY_COLUMN, column(timestamp_col).cast("date")).hint(
        "rebalance", DAY_COLUMN
    )


def is_partitioned_by_day(spark: SparkSession, path: str) -> bool:
    """Return whether a table has date partition directories.

    A regular column with the same name is not guaranteed to hold the purchase date and allows no partition pruning.
    """
    return (
        files.last_match(
            spark, files.join_path(files.escape_glob(path), f"{DAY_COLUMN}=*")
        )
        is not None
    )


def day_partition_filter(cutoff: datetime) -> Column:
    """Return a predicate for the date partitions that can contain rows before the cutoff.

    Spark does not derive this partition filter from a filter on the timestamp.
    """
    return F.col(DAY_COLUMN).cast("date") <= F.lit(
        (cutoff - timedelta(microseconds=1)).date()
    )
