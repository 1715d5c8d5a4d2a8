"""Behavioural features of every client with purchases before the campaign."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.functions.columns import round_to_cents
from basketlift.functions.dates import wall_clock, elapsed_days
from basketlift.operators.segments import (
    SEGMENTS,
    compute_segment_thresholds,
    with_segment_flags,
)
from basketlift.operators.tallies import (
    collect_categories_if_small,
    summarise_clients,
    aggregate_lines,
)
from basketlift.settings import DEFAULT_SETTINGS
from basketlift.sources.scratch import materialize

# Maps each ratio feature to its (numerator, denominator) columns.
RATIOS = {
    "avg_spent_per_line": ("total_spent", "rows_cnt"),
    "avg_spent_per_transaction": ("total_spent", "transaction_cnt"),
    "avg_qty_per_line": ("total_quantity", "rows_cnt"),
    "avg_lines_per_transaction": ("rows_cnt", "transaction_cnt"),
    "purchase_frequency_per_active_day": ("transaction_cnt", "active_days"),
    "category_top1_share": ("top_category_lines", "rows_cnt"),
    "own_trademark_share": ("own_trademark_lines", "rows_cnt"),
    "alcohol_share": ("alcohol_lines", "rows_cnt"),
    "category_diversity_proxy": ("unique_product_cnt", "rows_cnt"),
}

# Features computed over a client's full history, in output column order.
LIFETIME_FEATURES = (
    "rows_cnt",
    "transaction_cnt",
    "unique_product_cnt",
    "unique_store_cnt",
    "active_days",
    "period_days",
    "days_since_last_purchase",
    "total_spent",
    "total_quantity",
    "avg_spent_per_line",
    "avg_spent_per_transaction",
    "avg_qty_per_line",
    "avg_lines_per_transaction",
    "purchase_frequency_per_active_day",
    "category_top1_share",
    "own_trademark_share",
    "alcohol_share",
    "total_points_received",
    "total_points_spent",
    "total_trn_sum_from_iss",
    "total_trn_sum_from_red",
    "category_diversity_proxy",
)

SPEND_TREND = "spend_trend_30_to_90"

# Only MIX_FEATURES need the product catalogue, and only DAY_FEATURES need distinct purchase dates.
MIX_FEATURES = ("category_top1_share", "own_trademark_share", "alcohol_share")
DAY_FEATURES = ("active_days", "purchase_frequency_per_active_day")

# Key features highlighted in reports and charts.
MAIN_FEATURES = (
    "total_spent",
    "transaction_cnt",
    "unique_product_cnt",
    "days_since_last_purchase",
    "spent_last_30d",
    "spent_last_90d",
)


def window_feature_names(windows: Sequence[int]) -> list[str]:
    """Return the spend, transaction count and distinct product feature names for each lookback window."""
    return [
        f"{metric}_last_{days}d"
        for days in windows
        for metric in ("spent", "trx", "unique_products")
    ]


def purchase_feature_names(windows: Sequence[int]) -> list[str]:
    """Return all purchase feature names in output column order (38 with the default lookback windows)."""
    trend_features = [SPEND_TREND] if {30, 90} <= set(windows) else []
    log_features = ["log_total_spent", "log_transaction_cnt"]
    return [
        *LIFETIME_FEATURES,
        *window_feature_names(windows),
        *log_features,
        *trend_features,
        *SEGMENTS,
    ]


def purchase_features(
    purchases: DataFrame,
    products: DataFrame | None,
    cutoff: datetime,
    windows: Sequence[int] = DEFAULT_SETTINGS.windows,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Return `client_id` and the requested features (all by default), reading only the purchase data they need."""
    names = purchase_feature_names(windows) if names is None else names
    aggregates = aggregate_lines(
        purchases, cutoff, windows, by_day=any(name in DAY_FEATURES for name in names)
    )
    summary = summarise_clients(
        aggregates, products, cutoff, windows, collect_categories_if_small(products)
    )
    return select_features(with_derived_features(summary, cutoff), names)


def with_derived_features(summary: DataFrame, cutoff: datetime) -> DataFrame:
    """Add the features derived from each client's summary row. Undefined values are null, never NaN."""
    first_purchase = F.col("first_purchase")
    last_purchase = F.col("last_purchase")
    derived = {
        name: F.try_divide(numerator, denominator)
        for name, (numerator, denominator) in RATIOS.items()
    } | {
        "period_days": elapsed_days(first_purchase, last_purchase),
        "days_since_last_purchase": elapsed_days(last_purchase, wall_clock(cutoff)),
        "log_total_spent": F.log1p("total_spent"),
        "log_transaction_cnt": F.log1p("transaction_cnt"),
    }
    if {"spent_last_30d", "spent_last_90d"} <= set(summary.columns):
        # Round before the zero check: a refund can offset a purchase and leave only floating-point error.
        derived[SPEND_TREND] = F.when(
            round_to_cents("spent_last_90d") != 0,
            F.try_divide("spent_last_30d", "spent_last_90d"),
        )
    return summary.withColumns(derived)


def select_features(clients: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select `client_id` and the requested features. Segment flags use thresholds computed over all of `clients`."""
    segments = [name for name in names if name in SEGMENTS]
    if segments:
        required_columns = dict.fromkeys(SEGMENTS.get(name, name) for name in names)
        clients = materialize(clients.select("client_id", *required_columns))
        clients = with_segment_flags(
            clients, compute_segment_thresholds(clients, segments)
        )
    return clients.select("client_id", *names)


def round_spend_features(features: DataFrame) -> DataFrame:
    """Round the spend features to two decimals before they are binned or compared with quartiles."""
    spend_columns = [
        name
        for name in features.columns
        if name == "total_spent" or name.startswith("spent_last_")
    ]
    return features.withColumns({name: round_to_cents(name) for name in spend_columns})
