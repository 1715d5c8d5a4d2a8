"""Two-stage aggregation of the purchase log into exact sums and distinct counts per client.

The first stage aggregates lines by client and member, where a member is a day, receipt, store or product. The second
counts each client's members. No per-client set of ids is ever collected, which mitigates skew: a house card with a
third of all lines is distributed across all tasks by member, and reaches the second shuffle as one partial row per
task.

Each kind of member is aggregated from its own column-pruned scan. Grouping sets would scan once, but would shuffle
every metric for every kind, which is slower.

Days, receipts and stores repeat across lines, so map-side aggregation reduces them well. Products rarely repeat, so
in a large log their lines are first repartitioned by client. This keeps tasks small and puts most clients in a
single partition.

Partial aggregates from separate batches can be merged, so they also serve as the state of the incremental jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from basketlift.functions.columns import or_zero
from basketlift.functions.dates import within_days
from basketlift.functions.frames import require_columns, union_all
from basketlift.functions.workload import estimate_workload
from basketlift.operators.purchase_lines import (
    SALT_COLUMN,
    get_client_history,
    repartition_by_client,
    with_line_columns,
    with_product_attributes,
)
from basketlift.session import run_concurrently
from basketlift.sources.schemas import PURCHASES

# Maps each total to the purchase line column that it sums.
TOTALS = {
    "total_spent": "purchase_sum",
    "total_quantity": "product_quantity",
    "total_points_received": "points_received",
    "total_points_spent": "points_spent",
    "total_trn_sum_from_iss": "trn_sum_from_iss",
    "total_trn_sum_from_red": "trn_sum_from_red",
}

AGGREGATE_KEY = ("kind", "client_id", "member")

# Up to this many categories are aggregated with one conditional sum each. Above this limit, rows are grouped by
# category instead, which costs an extra shuffle.
MAX_CATEGORY_SUMS = 24


class PartialAggregates(NamedTuple):
    """Four tables keyed by `client_id` and `member`, each with only the metrics that its features need."""

    days: DataFrame
    receipts: DataFrame
    stores: DataFrame
    products: DataFrame

    def stacked(self) -> DataFrame:
        """Union the four tables into one with a `kind` column, for storage."""
        return union_all(
            table.withColumns(
                {"kind": F.lit(kind), "member": F.col("member").cast("string")}
            )
            for kind, table in self._asdict().items()
        )

    @classmethod
    def from_stacked(cls, stacked: DataFrame) -> PartialAggregates:
        """Split a stacked table by `kind`. Spark pushes each kind's filter and projection down to the file scan."""
        return cls(
            *(
                stacked.filter(F.col("kind") == kind).drop("kind")
                for kind in cls._fields
            )
        )


def aggregate_lines(
    purchases: DataFrame, cutoff: datetime, windows: Sequence[int], by_day: bool = True
) -> PartialAggregates:
    """Compute partial aggregates of the purchase lines before the cutoff.

    Receipt amounts and points are summed over every line that carries them, not once per receipt;
    `audit_receipt_spend` measures the effect. If `by_day` is false, sums are aggregated directly by client, which
    saves a shuffle but means active days cannot be counted.
    """
    require_columns(purchases, PURCHASES.names, "the purchases table")
    lines = with_line_columns(get_client_history(purchases, cutoff), cutoff)
    timestamp = F.col("transaction_datetime")
    line_count = F.count("*").alias("rows_cnt")
    last_purchase = F.max(timestamp).alias("last_purchase")
    amounts = {total: F.col(source) for total, source in TOTALS.items()} | {
        f"spent_last_{days}d": F.when(
            within_days(timestamp, cutoff, days), F.col("purchase_sum")
        )
        for days in windows
    }

    def group_by_member(member_col: str) -> GroupedData:
        return lines.filter(F.isnotnull(member_col)).groupBy(
            "client_id", F.col(member_col).alias("member")
        )

    def group_by_product() -> GroupedData:
        workload = estimate_workload(lines, "client_id")
        if workload is None:
            return group_by_member("product_id")
        repartitioned = repartition_by_client(
            lines.filter(F.isnotnull("product_id")), workload, F.col("product_id")
        )
        return repartitioned.groupBy(
            SALT_COLUMN, "client_id", F.col("product_id").alias("member")
        )

    return PartialAggregates(
        days=lines.groupBy(
            "client_id", (F.col("date_only") if by_day else F.lit(None)).alias("member")
        ).agg(
            line_count,
            F.min(timestamp).alias("first_purchase"),
            last_purchase,
            *(F.sum(or_zero(amount)).alias(name) for name, amount in amounts.items()),
        ),
        receipts=group_by_member("transaction_id").agg(last_purchase),
        stores=group_by_member("store_id").agg(line_count),
        products=group_by_product().agg(line_count, last_purchase).drop(SALT_COLUMN),
    )


def merge_tallies(stacked: DataFrame) -> DataFrame:
    """Merge the stacked partial aggregates of several batches into one row per aggregate key."""
    return stacked.groupBy(*AGGREGATE_KEY).agg(*_merge_expressions(stacked))


def merge_aggregates_by_kind(aggregates: PartialAggregates) -> PartialAggregates:
    """Merge partial aggregates like `merge_tallies`, but per kind, for a full log that is about to be summarised.

    Few members recur across batches, so a large table is repartitioned by client instead of being aggregated
    map-side. This keeps tasks small, and they output little more than one row per client.
    """

    def merge_table(table: DataFrame) -> DataFrame:
        agg_exprs = _merge_expressions(table)
        workload = estimate_workload(table, "client_id")
        if workload is None:
            return table.groupBy("client_id", "member").agg(*agg_exprs)
        repartitioned = repartition_by_client(table, workload, F.col("member"))
        return (
            repartitioned.groupBy(SALT_COLUMN, "client_id", "member")
            .agg(*agg_exprs)
            .drop(SALT_COLUMN)
        )

    return PartialAggregates(
        *run_concurrently(
            aggregates.days.sparkSession,
            [partial(merge_table, table) for table in aggregates],
        )
    )


def collect_categories_if_small(products: DataFrame | None) -> list[str] | None:
    """Return the catalogue's sorted distinct categories, or None if there are more than `MAX_CATEGORY_SUMS`."""
    if products is None or "level_1" not in products.columns:
        return []
    rows = products.select("level_1").dropna().distinct().take(MAX_CATEGORY_SUMS + 1)
    return (
        sorted(row.level_1 for row in rows) if len(rows) <= MAX_CATEGORY_SUMS else None
    )


def summarise_clients(
    aggregates: PartialAggregates,
    products: DataFrame | None,
    cutoff: datetime,
    windows: Sequence[int],
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per client with sums, first and last purchase, distinct counts and lines per product attribute.

    The four summaries are already partitioned by client, so joining them needs no shuffle. Spark prunes the join and
    scan of any summary whose columns are not selected downstream. Passing `categories`, the result of
    `collect_categories_if_small` for the same catalogue, saves a shuffle without changing the result.
    """
    active_days = F.count("member").alias("active_days")
    receipt_counts = {
        "transaction_cnt": F.count("*"),
        **_recent_counts("trx", cutoff, windows),
    }
    summary = aggregates.days.groupBy("client_id").agg(
        active_days, *_merge_expressions(aggregates.days)
    )
    for kind_summary in (
        aggregates.receipts.groupBy("client_id").agg(*_alias_columns(receipt_counts)),
        aggregates.stores.groupBy("client_id").agg(
            F.count("*").alias("unique_store_cnt")
        ),
        _summarise_products(aggregates.products, products, cutoff, windows, categories),
    ):
        summary = summary.join(kind_summary.hint("merge"), "client_id", "left")
    return summary.fillna(
        0, [name for name in summary.columns if name != "top_category_lines"]
    )


def summarise_stacked(
    stacked: DataFrame,
    products: DataFrame | None,
    cutoff: datetime,
    windows: Sequence[int],
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the same result as `summarise_clients` in one pass over stacked aggregates instead of one per kind.

    Every metric is carried for every kind, so this suits a subset of clients whose rows are expensive to select.
    """
    is_day, is_receipt, is_store, is_product = (
        F.col("kind") == kind for kind in PartialAggregates._fields
    )
    line_count = F.when(is_product, F.col("rows_cnt"))
    counts = {
        "active_days": F.count_if(is_day),
        "transaction_cnt": F.count_if(is_receipt),
        "unique_store_cnt": F.count_if(is_store),
        "unique_product_cnt": F.count_if(is_product),
        **_recent_counts("trx", cutoff, windows, is_receipt),
        **_recent_counts("unique_products", cutoff, windows, is_product),
        "own_trademark_lines": F.sum(or_zero(line_count * F.col("is_own_trademark"))),
        "alcohol_lines": F.sum(or_zero(line_count * F.col("is_alcohol"))),
        "rows_cnt": F.sum(F.when(is_day, F.col("rows_cnt"))),
    }
    enriched = with_product_attributes(
        stacked.withColumn("product_id", F.col("member")), products
    )
    merge_exprs = _merge_expressions(stacked.drop("rows_cnt"))
    return _with_top_category(
        enriched, [*_alias_columns(counts), *merge_exprs], line_count, categories
    )


def _summarise_products(
    product_aggregates: DataFrame,
    products: DataFrame | None,
    cutoff: datetime,
    windows: Sequence[int],
    categories: Sequence[str] | None,
) -> DataFrame:
    """Count each client's distinct products, lines per product flag, and top-category lines (null if unknown)."""
    product_aggregates = with_product_attributes(
        product_aggregates.withColumnRenamed("member", "product_id"), products
    )
    counts = {
        "unique_product_cnt": F.count("*"),
        **_recent_counts("unique_products", cutoff, windows),
        "own_trademark_lines": F.expr("sum(rows_cnt * is_own_trademark)"),
        "alcohol_lines": F.expr("sum(rows_cnt * is_alcohol)"),
    }
    # Without a catalogue every category is null, so skip the shuffle by category.
    return _with_top_category(
        product_aggregates,
        _alias_columns(counts),
        F.col("rows_cnt"),
        [] if products is None else categories,
    )


def _with_top_category(
    df: DataFrame,
    agg_exprs: list[Column],
    line_count: Column,
    categories: Sequence[str] | None,
) -> DataFrame:
    """Aggregate `agg_exprs` by client and add `top_category_lines`, the most lines in any one non-null category."""
    category = F.col("level_1")
    if categories is None:
        category_lines = F.sum(F.when(category.isNotNull(), line_count)).alias(
            "top_category_lines"
        )
        per_category = df.groupBy("client_id", category).agg(*agg_exprs, category_lines)
        return per_category.groupBy("client_id").agg(
            *_merge_expressions(per_category.drop("level_1"))
        )
    # Non-nullable sums are much cheaper to update. No aggregate row has zero lines, so 0 can safely mean no category.
    category_sums = [
        F.sum(F.when(category == name, or_zero(line_count)).otherwise(0))
        for name in categories
    ]
    max_lines = F.array_max(F.array(F.lit(0).cast("long"), *category_sums))
    return df.groupBy("client_id").agg(
        *agg_exprs, F.when(max_lines > 0, max_lines).alias("top_category_lines")
    )


def _recent_counts(
    prefix: str,
    cutoff: datetime,
    windows: Sequence[int],
    condition: Column | None = None,
) -> dict[str, Column]:
    """Build expressions that count the members whose last purchase falls within each lookback window."""
    last_purchase = (
        F.col("last_purchase")
        if condition is None
        else F.when(condition, F.col("last_purchase"))
    )
    return {
        f"{prefix}_last_{days}d": F.count_if(within_days(last_purchase, cutoff, days))
        for days in windows
    }


def _merge_expressions(df: DataFrame) -> list[Column]:
    """Build expressions that merge partial aggregates: min or max for a few columns, and sum for the rest."""
    agg_overrides = {
        "first_purchase": F.min,
        "last_purchase": F.max,
        "last_version": F.max,
        "top_category_lines": F.max,
    }
    return [
        agg_overrides.get(name, F.sum)(name).alias(name)
        for name in df.columns
        if name not in AGGREGATE_KEY
    ]


def _alias_columns(expressions: dict[str, Column]) -> list[Column]:
    return [expression.alias(name) for name, expression in expressions.items()]
