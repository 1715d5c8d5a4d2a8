"""Single-pass, bounded-memory approximations for use when the exact operators are too expensive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.functions.columns import column, or_zero, sql_double
from basketlift.functions.dates import within_days
from basketlift.functions.frames import numeric_columns
from basketlift.operators.purchase_lines import get_client_history
from basketlift.operators.uplift_metrics import (
    arm_indicators,
    qini,
    require_binary_treatment,
)

# HyperLogLog precision (log2 of the bucket count): standard errors of 1.6% and 0.8%. Near-exact at low cardinality.
CLIENT_SKETCH_BITS = 12
COLUMN_SKETCH_BITS = 14

# KLL quantile sketch size, giving a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096

# Accuracy of `percentile_approx`; the rank error is its reciprocal.
PERCENTILE_ACCURACY = 10_000

# Table-wide sketches are first merged in this many groups, so no single task merges those of every input split.
MERGE_GROUPS = 256
# The equivalent for per-client sketches. It is smaller because each client produces one row per group.
CLIENT_MERGE_GROUPS = 32

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def approx_distinct_counts(
    purchases: DataFrame, cutoff: datetime, windows: Sequence[int]
) -> DataFrame:
    """Return the exact `rows_cnt` and approximate distinct-count features for each client with purchase history.

    A skewed client can produce sketches in every input split, so they are merged with a two-stage aggregation.
    """
    timestamp = F.col("transaction_datetime")
    lines = get_client_history(purchases, cutoff).select(
        "client_id",
        timestamp,
        *(
            _hash_for_sketch(F.col(name)).alias(name)
            for name in ("transaction_id", "product_id", "store_id")
        ),
        F.unix_date(timestamp.cast("date")).alias("day"),
    )
    inputs = {
        "transaction_cnt": F.col("transaction_id"),
        "unique_product_cnt": F.col("product_id"),
        "unique_store_cnt": F.col("store_id"),
        "active_days": F.col("day"),
    }
    for days in windows:
        inputs[f"trx_last_{days}d"] = F.when(
            within_days(timestamp, cutoff, days), F.col("transaction_id")
        )
        inputs[f"unique_products_last_{days}d"] = F.when(
            within_days(timestamp, cutoff, days), F.col("product_id")
        )
    salted_df = lines.withColumn(
        "merge_group", F.pmod(F.spark_partition_id(), CLIENT_MERGE_GROUPS)
    )
    partial_df = salted_df.groupBy("client_id", "merge_group").agg(
        F.count("*").alias("rows_cnt"),
        *(
            F.hll_sketch_agg(expr, CLIENT_SKETCH_BITS).alias(name)
            for name, expr in inputs.items()
        ),
    )
    return partial_df.groupBy("client_id").agg(
        F.sum("rows_cnt").alias("rows_cnt"),
        *(_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in inputs),
    )


def approx_profile(df: DataFrame) -> DataFrame:
    """Profile each column in a single scan: exact counts, min and max, and approximate `n_unique` and quartiles."""
    names = df.columns
    numeric_names = numeric_columns(df)
    partial_structs, final_structs = [], []
    for index, name in enumerate(names):
        value = column(name)
        partial = F.col(f"part_{index}")
        count = or_zero(F.sum(partial["count"]))
        aggs = {
            "count": F.count(value),
            "distinct": F.hll_sketch_agg(_hash_for_sketch(value), COLUMN_SKETCH_BITS),
        }
        stats = {
            "column_name": F.lit(name),
            "count": count,
            "missing": or_zero(F.sum("rows")) - count,
            "n_unique": F.when(
                count > 0, _sketch_estimate(F.hll_union_agg(partial["distinct"]))
            ).otherwise(0),
        } | dict.fromkeys(["min", *QUARTILES, "max"], F.lit(None).cast("double"))
        if name in numeric_names:
            numeric_value = value.cast("double")
            sketch = F.kll_sketch_agg_double(numeric_value, QUANTILE_SKETCH_SIZE)
            aggs |= {
                "min": F.min(numeric_value),
                "max": F.max(numeric_value),
                "ranks": sketch,
            }
            merged_kll = F.when(
                count > 0,
                F.kll_merge_agg_double(partial["ranks"], QUANTILE_SKETCH_SIZE),
            )
            stats |= {"min": F.min(partial["min"]), "max": F.max(partial["max"])}
            stats |= {
                label: F.kll_sketch_get_quantile_double(merged_kll, F.lit(p))
                for label, p in QUARTILES.items()
            }
        partial_structs.append(_named_struct(aggs).alias(f"part_{index}"))
        final_structs.append(_named_struct(stats))
    grouped = df.withColumn(
        "_merge_group", F.pmod(F.spark_partition_id(), MERGE_GROUPS)
    ).groupBy("_merge_group")
    partial_df = grouped.agg(F.count("*").alias("rows"), *partial_structs)
    return partial_df.agg(F.array(*final_structs).alias("profile")).select(
        F.inline("profile")
    )


def approx_qini_curve(
    scored: DataFrame, score_col: str = "score", n_points: int = 100
) -> DataFrame:
    """Compute the Qini curve at approximate score percentiles, using two scans and no sort.

    Only the thresholds are approximate. Each point's metrics are exact for all clients at or above its threshold, so
    tied scores are never split. Clients without a score are excluded.
    """
    require_binary_treatment(scored)
    scored = scored.select(
        "treatment_flg", "target", column(score_col).cast("double").alias("score")
    )
    scored = scored.dropna(subset="score")
    levels = [(n_points - point) / n_points for point in range(1, n_points + 1)]
    estimates = F.percentile_approx("score", levels, PERCENTILE_ACCURACY)
    row_count, thresholds = scored.agg(F.count("*"), estimates).first()
    thresholds = thresholds or [0.0]
    bin_totals = scored.groupBy(
        _search_thresholds(thresholds).alias("first_point")
    ).agg(
        *(or_zero(F.sum(expr)).alias(name) for name, expr in arm_indicators().items())
    )
    cumulative_totals = (
        bin_totals.withColumn(
            "point", F.explode(F.sequence("first_point", F.lit(n_points)))
        )
        .groupBy("point")
        .agg(*(F.sum(name).alias(name) for name in arm_indicators()))
    )
    return cumulative_totals.select(
        "point",
        F.element_at(F.lit(thresholds), F.col("point")).alias("threshold"),
        "cum_treated",
        "cum_control",
        F.try_divide(F.expr("cum_treated + cum_control"), F.lit(row_count)).alias(
            "population_share"
        ),
        qini().alias("qini"),
    )


def _search_thresholds(thresholds: Sequence[float]) -> Column:
    """Binary-search descending thresholds for the one-based index of the first one that `score` meets or exceeds."""

    def build_sql(low: int, high: int) -> str:
        if low == high:
            return str(low + 1)
        mid = (low + high) // 2
        return f"if(score >= {sql_double(thresholds[mid])}, {build_sql(low, mid)}, {build_sql(mid + 1, high)})"

    return F.expr(build_sql(0, len(thresholds) - 1))


def _hash_for_sketch(value: Column) -> Column:
    """Hash a non-null value of any type to a long, since HLL sketches skip empty strings and reject doubles."""
    return F.when(value.isNotNull(), F.xxhash64(value))


def _sketch_estimate(sketch: Column) -> Column:
    """Return an HLL sketch's cardinality estimate. The self-union makes it independent of insertion order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def _named_struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
