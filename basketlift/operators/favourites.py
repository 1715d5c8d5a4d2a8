"""High-cardinality categorical features: each client's most frequent store, product and brand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.functions.frames import require_columns, union_all
from basketlift.functions.workload import estimate_workload
from basketlift.operators.purchase_lines import get_client_history

FAVOURITE_COLUMNS = ("top_store", "top_product", "top_brand")


def compute_favourites(
    purchases: DataFrame, products: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return each client's store, product and brand with the most purchase lines before the cutoff.

    Ties go to the smallest ID, and a favourite is null if the client has no non-null value for it.

    Lines are pre-aggregated per client and value before the product catalogue is joined. Clients rarely repeat a
    product, so a large log is repartitioned by client and each client's product and brand are resolved in one task.
    Hot keys, such as house cards, are instead aggregated map-side and spread across all tasks by product.
    """
    require_columns(products, ["product_id", "brand_id"], "the products table")
    history = get_client_history(purchases, cutoff)
    store_counts = (
        history.filter(F.isnotnull("store_id")).groupBy("client_id", "store_id").count()
    )
    candidates = [
        store_counts.select(
            "client_id", _frequency_sort_key("count", "store_id").alias("top_store")
        )
    ]
    candidates += [
        _top_product_candidates(lines, products)
        for lines in _split_by_skew(history.filter(F.isnotnull("product_id")))
    ]
    return (
        union_all(candidates)
        .groupBy("client_id")
        .agg(*(F.min(name)["value"].alias(name) for name in FAVOURITE_COLUMNS))
    )


def _split_by_skew(lines: DataFrame) -> list[DataFrame]:
    """Split lines into regular clients, repartitioned by client, and hot keys. Small inputs are not split."""
    workload = estimate_workload(lines, "client_id")
    if workload is None:
        return [lines]
    is_hot_key = F.col("client_id").isin(workload.crowded)
    return [
        lines.filter(~is_hot_key).repartition(workload.n_tasks, "client_id"),
        lines.filter(is_hot_key),
    ]


def _top_product_candidates(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return each client's `top_product` and `top_brand` sort keys, both derived from one count of the lines."""
    product_counts = lines.groupBy("client_id", "product_id").count()
    brand_counts = (
        product_counts.join(
            products.select("product_id", "brand_id"), "product_id", "left"
        )
        .groupBy("client_id", "brand_id")
        .agg(
            F.sum("count").alias("n_lines"),
            F.min(_frequency_sort_key("count", "product_id")).alias("top_product"),
        )
    )
    return brand_counts.groupBy("client_id").agg(
        F.min("top_product").alias("top_product"),
        F.min(_frequency_sort_key("n_lines", "brand_id")).alias("top_brand"),
    )


def _frequency_sort_key(count_col: str, value_col: str) -> Column:
    """Build a struct that sorts by descending count, then ascending value. It is null if the value is null."""
    return F.when(
        F.isnotnull(value_col),
        F.struct((-F.col(count_col)).alias("order"), F.col(value_col).alias("value")),
    )
