"""Filtering, validation and enrichment of purchase line items."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.errors import EmptyHistoryError, InputError
from basketlift.functions.columns import or_zero
from basketlift.functions.dates import wall_clock, elapsed_days
from basketlift.functions.workload import Workload
from basketlift.sources.schemas import PRODUCTS

PRODUCT_ATTRIBUTES = ("level_1", "is_own_trademark", "is_alcohol")
SALT_COLUMN = "_lot"


def filter_before_cutoff(purchases: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the lines with a timestamp strictly before the cutoff."""
    return purchases.filter(F.col("transaction_datetime") < wall_clock(cutoff))


def get_client_history(purchases: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the lines used to build features: pre-cutoff, with a non-null `client_id`. Duplicates are kept."""
    return filter_before_cutoff(purchases, cutoff).filter(F.isnotnull("client_id"))


def repartition_by_client(
    lines: DataFrame, workload: Workload, salt_key: Column
) -> DataFrame:
    """Repartition lines by client, salting skewed clients with `salt_key` to spread them across all partitions.

    The result is partitioned by `SALT_COLUMN`, so an aggregation whose grouping keys include it needs no shuffle.
    """
    client_id = F.col("client_id")
    salt = F.xxhash64(client_id, F.when(client_id.isin(workload.crowded), salt_key))
    return lines.withColumn(SALT_COLUMN, salt).repartition(
        workload.n_tasks, SALT_COLUMN
    )


def require_history(purchases: DataFrame, cutoff: datetime) -> None:
    """Raise `EmptyHistoryError` if no client has a purchase before the cutoff. Stops scanning at the first match."""
    if get_client_history(purchases, cutoff).select("client_id").first() is None:
        raise EmptyHistoryError(
            f"no client has a purchase before the cutoff {cutoff}; is the cutoff too early, or are times unreadable?"
        )


def require_unique_products(products: DataFrame) -> None:
    """Raise `InputError` if the catalogue has a duplicate `product_id`, which would double-count its lines."""
    duplicate = (
        products.groupBy("product_id")
        .count()
        .filter("count > 1 AND product_id IS NOT NULL")
        .first()
    )
    if duplicate is not None:
        raise InputError(
            f"the products table lists {duplicate.product_id!r} {duplicate['count']} times"
        )


def compute_catalogue_checksum(products: DataFrame) -> str:
    """Return a checksum of the catalogue columns used by the features, independent of row order."""
    row_json = F.to_json(
        F.struct(
            *(
                name
                for name in ("product_id", *PRODUCT_ATTRIBUTES)
                if name in products.columns
            )
        )
    )
    return "{} products, checksum {}".format(
        *products.agg(F.count("*"), F.bit_xor(F.xxhash64(row_json))).first()
    )


def with_product_attributes(df: DataFrame, products: DataFrame | None) -> DataFrame:
    """Add the product category and flags to each row, with nulls for unknown products or missing attributes.

    `product_id` must be unique in the catalogue. No join hint is set: Spark broadcasts the catalogue if it is small
    enough, and otherwise uses a shuffle join and splits the skewed partitions of best-selling products.
    """
    available_columns = (
        []
        if products is None
        else [name for name in PRODUCT_ATTRIBUTES if name in products.columns]
    )
    if available_columns:
        df = df.join(
            products.select("product_id", *available_columns), "product_id", "left"
        )
    missing_fields = [
        PRODUCTS[name] for name in PRODUCT_ATTRIBUTES if name not in available_columns
    ]
    return df.select(
        "*",
        *(
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in missing_fields
        ),
    )


def with_line_columns(lines: DataFrame, cutoff: datetime) -> DataFrame:
    """Add each line's date, days before the cutoff, and total (regular plus express) points received and spent."""
    timestamp = F.col("transaction_datetime")
    return lines.withColumns(
        {
            "date_only": timestamp.cast("date"),
            "days_before_campaign": elapsed_days(timestamp, wall_clock(cutoff)),
            "points_received": or_zero("regular_points_received")
            + or_zero("express_points_received"),
            "points_spent": or_zero("regular_points_spent")
            + or_zero("express_points_spent"),
        }
    )


def enrich_lines(
    purchases: DataFrame, products: DataFrame, cutoff: datetime
) -> DataFrame:
    """Add product attributes and derived columns to the pre-cutoff lines, including those with a null `client_id`."""
    lines = with_product_attributes(filter_before_cutoff(purchases, cutoff), products)
    return with_line_columns(
        lines.select(*purchases.columns, *PRODUCT_ATTRIBUTES), cutoff
    )


def compute_home_stores(purchases: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the `store_id` with the most pre-cutoff lines for each client, breaking ties by smallest id."""
    counts = (
        get_client_history(purchases, cutoff)
        .dropna(subset="store_id")
        .groupBy("client_id", "store_id")
        .count()
    )
    top_store = F.min(F.struct(-F.col("count"), "store_id"))
    return counts.groupBy("client_id").agg(top_store["store_id"].alias("store_id"))
