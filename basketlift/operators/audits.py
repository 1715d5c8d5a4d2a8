"""Data quality checks for feature inputs: join key coverage, cutoff leakage and line-level amounts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.functions.columns import round_to_cents, or_zero
from basketlift.functions.dates import wall_clock
from basketlift.functions.frames import union_all

# The (source, target) table pairs that the feature store combines on `client_id`.
CLIENT_RELATIONS = (
    ("purchases", "clients"),
    ("train", "clients"),
    ("test", "clients"),
    ("train", "purchases"),
    ("test", "purchases"),
    ("train", "test"),
)


def key_coverage(
    tables: Mapping[str, DataFrame], join_key: str, relations: Sequence[tuple[str, str]]
) -> DataFrame:
    """For each (source, target) pair of table names, count the source rows whose join key exists in the target.

    A single aggregation counts rows per key across all tables, which covers every relation without a join.
    """
    tagged_df = union_all(
        table.select(join_key, F.lit(index).alias("origin"))
        for index, table in enumerate(tables.values())
    )
    key_counts_df = tagged_df.groupBy(join_key).agg(
        *(
            F.count_if(F.col("origin") == index).alias(name)
            for index, name in enumerate(tables)
        )
    )

    def build_coverage_struct(source: str, target: str) -> Column:
        def count_source_rows(condition: Column) -> Column:
            return or_zero(F.sum(F.when(condition, F.col(source))))

        is_unmatched = F.isnotnull(join_key) & (F.col(target) == 0)
        return F.struct(
            F.lit(f"{source}_to_{target}").alias("relation"),
            or_zero(F.sum(source)).alias("n_rows"),
            count_source_rows(F.isnull(join_key)).alias("null_key_rows"),
            count_source_rows(F.isnotnull(join_key) & (F.col(target) > 0)).alias(
                "matched_rows"
            ),
            count_source_rows(is_unmatched).alias("unmatched_rows"),
            F.count_if(is_unmatched & (F.col(source) > 0)).alias("unmatched_keys"),
        )

    report = F.array(
        *(build_coverage_struct(source, target) for source, target in relations)
    )
    return key_counts_df.agg(report.alias("report")).select(F.inline("report"))


def campaign_key_coverage(
    clients: DataFrame,
    products: DataFrame,
    purchases: DataFrame,
    train: DataFrame,
    test: DataFrame,
) -> DataFrame:
    """Return `key_coverage` for every feature store join, plus the overlap between train and test."""
    product_tables = {"purchases": purchases, "products": products}
    client_tables = {
        "purchases": purchases,
        "clients": clients,
        "train": train,
        "test": test,
    }
    return key_coverage(
        product_tables, "product_id", [("purchases", "products")]
    ).unionByName(key_coverage(client_tables, "client_id", CLIENT_RELATIONS))


def cutoff_audit(
    clients: DataFrame, purchases: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return one row counting purchase lines before and after the cutoff, and redemptions after it or before issue."""
    transaction_ts = F.col("transaction_datetime")
    redeem_ts = F.col("first_redeem_date")
    cutoff_ts = wall_clock(cutoff)
    line_counts_df = purchases.groupBy("client_id").agg(
        F.count_if(transaction_ts < cutoff_ts).alias("lines_before"),
        F.count_if(transaction_ts >= cutoff_ts).alias("lines_after"),
        F.count_if(transaction_ts.isNull()).alias("lines_without_time"),
    )
    only_after_cutoff = F.expr(
        "client_id IS NOT NULL AND lines_after > 0 AND lines_before = 0"
    ).cast("long")
    redemption_counts_df = clients.agg(
        F.count_if(redeem_ts >= cutoff_ts).alias("redeemed_after"),
        F.count_if(redeem_ts < F.col("first_issue_date")).alias(
            "redeemed_before_issue"
        ),
    )
    counts_df = union_all(
        [
            line_counts_df.withColumn("clients_only_after", only_after_cutoff).drop(
                "client_id"
            ),
            redemption_counts_df,
        ]
    )
    return counts_df.agg(
        cutoff_ts.alias("cutoff"),
        *(or_zero(F.sum(name)).alias(name) for name in counts_df.columns),
    )


def audit_receipt_spend(history: DataFrame) -> DataFrame:
    """Compare each client's spend summed over lines with its spend deduplicated by receipt.

    Each receipt contributes its maximum amount and is flagged as conflicting if its lines have different amounts.
    A line with a null `transaction_id` counts as a separate receipt.
    """
    has_id = F.isnotnull("transaction_id")
    amount = F.col("purchase_sum")
    receipts_df = history.groupBy("client_id", "transaction_id").agg(
        F.when(has_id, 1).otherwise(F.count("*")).alias("receipts"),
        (has_id & (F.min(amount) < F.max(amount))).alias("conflicting"),
        or_zero(F.sum(amount)).alias("line_spend"),
        or_zero(F.when(has_id, F.max(amount)).otherwise(F.sum(amount))).alias(
            "receipt_spend"
        ),
    )
    client_totals_df = receipts_df.groupBy("client_id").agg(
        F.sum("receipts").alias("receipts"),
        F.count_if("conflicting").alias("conflicting_receipts"),
        F.sum("line_spend").alias("line_spend"),
        F.sum("receipt_spend").alias("receipt_spend"),
    )
    inflation_ratio = F.when(
        round_to_cents("receipt_spend") != 0,
        F.try_divide("line_spend", "receipt_spend"),
    )
    return client_totals_df.withColumn("inflation", inflation_ratio)
