"""Point-in-time snapshots of the main purchase features, for backtesting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.errors import InputError
from basketlift.functions.columns import flag, or_zero
from basketlift.functions.dates import wall_clock, elapsed_days, within_days
from basketlift.operators.purchase_lines import get_client_history
from basketlift.operators.quantiles import quantile_table
from basketlift.operators.segments import SEGMENT_QUANTILE, segment_measure
from basketlift.sources.scratch import materialize_columnar

SNAPSHOT_WINDOWS = (30, 90)


def feature_snapshots(purchases: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Return one row per cutoff (`as_of`) and client with earlier purchases, using only those purchases.

    All cutoffs share the same scans of the purchase log. Each client's features are aggregated into arrays with
    one element per cutoff and exploded afterwards, so purchase lines are never duplicated per cutoff.
    """
    cutoffs = sorted(set(cutoffs))
    if not cutoffs:
        raise InputError("a backfill needs at least one cutoff")
    history = get_client_history(purchases, cutoffs[-1])
    purchase_time = F.col("transaction_datetime")

    def aggregate_spend(cutoff: datetime) -> Column:
        before_cutoff = purchase_time < wall_clock(cutoff)
        period_filters = {"total_spent": before_cutoff} | {
            f"spent_last_{days}d": before_cutoff
            & within_days(purchase_time, cutoff, days)
            for days in SNAPSHOT_WINDOWS
        }
        return F.struct(
            wall_clock(cutoff).alias("as_of"),
            F.max(F.when(before_cutoff, purchase_time)).alias("last_purchase"),
            *(
                or_zero(F.sum(F.when(in_period, F.col("purchase_sum")))).alias(name)
                for name, in_period in period_filters.items()
            ),
        )

    def count_distinct_by_cutoff(id_col: str, output_col: str) -> DataFrame:
        first_seen = (
            history.filter(F.isnotnull(id_col))
            .groupBy("client_id", id_col)
            .agg(F.min(purchase_time).alias("since"))
        )
        counts = F.array(
            *(F.count_if(F.col("since") < wall_clock(cutoff)) for cutoff in cutoffs)
        )
        return (
            first_seen.groupBy("client_id").agg(counts.alias(output_col)).hint("merge")
        )

    snapshots = materialize_columnar(
        history.groupBy("client_id")
        .agg(F.array(*map(aggregate_spend, cutoffs)).alias("spend"))
        .join(
            count_distinct_by_cutoff("transaction_id", "receipts"), "client_id", "left"
        )
        .join(count_distinct_by_cutoff("product_id", "products"), "client_id", "left")
        .select(
            "client_id",
            "receipts",
            "products",
            F.posexplode("spend").alias("index", "then"),
        )
        .filter(F.isnotnull("then.last_purchase"))
        .select(
            "then.as_of",
            "client_id",
            "then.total_spent",
            or_zero(F.get("receipts", "index")).alias("transaction_cnt"),
            or_zero(F.get("products", "index")).alias("unique_product_cnt"),
            elapsed_days(F.col("then.last_purchase"), F.col("then.as_of")).alias(
                "days_since_last_purchase"
            ),
            *(f"then.spent_last_{days}d" for days in SNAPSHOT_WINDOWS),
        )
    )
    spend = segment_measure("high_value_user")
    thresholds = quantile_table(
        snapshots.withColumn("value", spend), ["as_of"], {"threshold": SEGMENT_QUANTILE}
    )
    high_value_flag = flag(spend >= F.col("threshold")).alias("high_value_user")
    return snapshots.join(thresholds, "as_of").select(
        *snapshots.columns, high_value_flag
    )
