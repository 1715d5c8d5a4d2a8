"""Summary statistics for numeric and text columns, plus data for histograms, density plots and box plots."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.functions.columns import or_zero
from basketlift.functions.frames import (
    broadcast_if_small,
    numeric_columns,
    unpivot_features,
    union_all,
    pad_missing_features,
)
from basketlift.operators.quantiles import quantile_table
from basketlift.sources.scratch import materialize

FIVE_NUMBER_SUMMARY = {"min": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "max": 1.0}
DENSITY_POINTS = 200
MIN_DENSITY = 1e-100
WHISKER_IQR_MULTIPLIER = 1.5

# Beyond this many bandwidths the Gaussian kernel underflows to exactly zero in double precision.
KERNEL_CUTOFF_BANDWIDTHS = 39


def value_counts(
    table: DataFrame,
    names: Sequence[str],
    by: Sequence[str] = (),
    as_type: str = "double",
) -> DataFrame:
    """Return the row count (`weight`) per `feature`, group and `value`, including nulls."""
    return (
        unpivot_features(table, names, by, as_type)
        .groupBy("feature", *by, "value")
        .agg(F.count("*").alias("weight"))
    )


class ColumnDistributions:
    """Exact statistics for numeric columns, optionally grouped by low-cardinality keys such as the treatment arm.

    The table is scanned once into checkpointed value counts. Every statistic is derived from these counts, so even
    a heavily skewed value collapses to one row. Rows with a null grouping key are excluded.
    """

    def __init__(
        self, table: DataFrame, names: Sequence[str], by: Sequence[str] = ()
    ) -> None:
        self._names = list(names)
        self._by = list(by)
        self._keys = ["feature", *by]
        self._counts = materialize(
            value_counts(table.dropna(subset=self._by), names, by)
        )
        self._values = self._counts.filter(F.isnotnull("value"))

    def summary(self) -> DataFrame:
        """Return the count, mean, sample standard deviation, min, max and quartiles per feature and group."""
        counts = (
            self._counts
            if self._by
            else pad_missing_features(self._counts, self._names)
        )
        # Moments about the median are numerically stable, as it lies within one standard deviation of the mean.
        moments = (
            counts.join(self._quartiles, self._keys, "left")
            .groupBy(*self._keys, "n", *FIVE_NUMBER_SUMMARY)
            .agg(
                F.expr("sum(weight * (value - p50))").alias("first"),
                F.expr("sum(weight * (value - p50) * (value - p50))").alias("second"),
            )
        )
        return moments.select(
            *self._keys,
            or_zero("n").alias("count"),
            F.expr("p50 + first / n").alias("mean"),
            F.expr("sqrt(try_divide(second - first * first / n, n - 1))").alias("std"),
            *FIVE_NUMBER_SUMMARY,
        )

    def box_stats(self) -> DataFrame:
        """Return quartiles, whiskers at the most extreme values within 1.5 IQR of the box, and outlier counts."""
        value = F.col("value")
        q1 = F.col("p25")
        q3 = F.col("p75")
        is_low_outlier = value < q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1)
        is_high_outlier = value > q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
        return (
            self._values.join(self._quartiles, self._keys)
            .groupBy(*self._keys, "n", "p25", "p50", "p75")
            .agg(
                F.least(q1, F.min(F.when(~is_low_outlier, value))).alias("whisker_low"),
                F.greatest(q3, F.max(F.when(~is_high_outlier, value))).alias(
                    "whisker_high"
                ),
                or_zero(F.sum(F.when(is_low_outlier, F.col("weight")))).alias(
                    "outliers_low"
                ),
                or_zero(F.sum(F.when(is_high_outlier, F.col("weight")))).alias(
                    "outliers_high"
                ),
            )
            .withColumnsRenamed({"p25": "q1", "p50": "median", "p75": "q3"})
        )

    def histogram(self, n_bins: int | None = None) -> DataFrame:
        """Count values in equal-width bins, including empty bins.

        All groups of a feature share the same bin edges. The last bin includes its right edge.
        """
        values = self._values.join(self._axes(n_bins), "feature")
        axis_cols = [*self._keys, "start", "span", "bins"]
        binned_values = values.select(
            *axis_cols,
            "weight",
            F.expr("least(bins - 1, int((value - start) * bins / span)) AS bin"),
        )
        all_bins = (
            values.select(*axis_cols)
            .distinct()
            .withColumn("bin", F.expr("explode(sequence(0, bins - 1))"))
        )
        bin_start = F.expr("start + bin * span / bins")
        return (
            union_all([binned_values, all_bins])
            .groupBy(*axis_cols, "bin")
            .agg(or_zero(F.sum("weight")).alias("count"))
            .withColumns(
                {"bin_start": bin_start, "bin_end": bin_start + F.expr("span / bins")}
            )
            .select(*self._keys, "bin", "bin_start", "bin_end", "count")
        )

    def density(
        self, n_bins: int | None = None, n_points: int = DENSITY_POINTS
    ) -> DataFrame:
        """Return a Gaussian kernel density estimate on an evenly spaced grid, also scaled to `histogram(n_bins)`.

        The bandwidth follows Scott's rule, so constant groups are omitted. Each distinct value is evaluated only
        at the grid points where its kernel can be non-zero, so the sums remain exact.
        """
        non_constant_stats = self.summary().filter("std > 0")
        bandwidths = broadcast_if_small(
            non_constant_stats.selectExpr(
                *self._keys, "count AS n", "std * pow(count, -0.2D) AS h"
            )
        )
        axes = self._axes(n_bins)
        x = F.expr(f"start + point * span / {n_points - 1}")

        def nearest_grid_index(offset_bandwidths: int) -> Column:
            position = F.expr(
                f"(value + {offset_bandwidths} * h - start) / span * {n_points - 1}"
            )
            return F.rint(
                F.least(F.greatest(position, F.lit(0)), F.lit(n_points - 1))
            ).cast("int")

        scaled_distance = (x - F.col("value")) / F.col("h")
        kernel_sums = (
            self._values.join(bandwidths, self._keys)
            .join(axes, "feature")
            .withColumn(
                "point",
                F.explode(
                    F.sequence(
                        nearest_grid_index(-KERNEL_CUTOFF_BANDWIDTHS),
                        nearest_grid_index(KERNEL_CUTOFF_BANDWIDTHS),
                    )
                ),
            )
            .groupBy(*self._keys, "point")
            .agg(
                F.sum(
                    F.col("weight") * F.exp(scaled_distance * scaled_distance / -2)
                ).alias("kernels")
            )
        )
        grid = bandwidths.join(axes, "feature").withColumn(
            "point", F.expr(f"explode(sequence(0, {n_points - 1}))")
        )
        estimate = F.col("kernels") / (F.col("n") * F.col("h") * math.sqrt(math.tau))
        density = F.when(estimate >= MIN_DENSITY, estimate).otherwise(0.0)
        return grid.join(kernel_sums, [*self._keys, "point"], "left").select(
            *self._keys,
            "point",
            x.alias("x"),
            density.alias("density"),
            (density * F.expr("n * (span / bins)")).alias("scaled_density"),
        )

    @cached_property
    def _quartiles(self) -> DataFrame:
        return quantile_table(self._values, self._keys, FIVE_NUMBER_SUMMARY)

    @cached_property
    def _pooled_quartiles(self) -> DataFrame:
        return (
            quantile_table(self._values, ["feature"], FIVE_NUMBER_SUMMARY)
            if self._by
            else self._quartiles
        )

    def _axes(self, n_bins: int | None) -> DataFrame:
        """Return each feature's axis `start`, `span` and number of `bins`. A constant feature gets one bin of width 1.

        The default bin count follows the Freedman-Diaconis rule, clamped between Sturges's rule and 2 * sqrt(n).
        """
        auto_bins = F.expr(
            "ceil(greatest(log2(n) + 1, least(2 * sqrt(n), try_divide((max - min) * cbrt(n), 2 * (p75 - p25)))))"
        )
        varies = F.expr("min < max")
        return self._pooled_quartiles.select(
            "feature",
            F.when(varies, F.col("min")).otherwise(F.col("min") - 0.5).alias("start"),
            F.when(varies, F.expr("max - min")).otherwise(1.0).alias("span"),
            F.when(varies, auto_bins if n_bins is None else n_bins)
            .otherwise(1)
            .cast("int")
            .alias("bins"),
        )


def summarise_text_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each column's non-null `count`, `n_unique`, mode `top` (smallest value on a tie) and its `freq`."""
    counts = value_counts(table, names, as_type="string").filter(F.isnotnull("value"))
    most_frequent = F.min(
        F.when(F.isnotnull("value"), F.struct(-F.col("weight"), "value"))
    )
    return (
        pad_missing_features(counts, names)
        .groupBy("feature")
        .agg(
            or_zero(F.sum("weight")).alias("count"),
            F.count("value").alias("n_unique"),
            most_frequent["value"].alias("top"),
            F.max("weight").alias("freq"),
        )
    )


def describe(table: DataFrame) -> DataFrame:
    """Return one summary row per column, treating all non-numeric columns as text."""
    numeric_cols = numeric_columns(table)
    text_cols = [name for name in table.columns if name not in numeric_cols]
    summaries = [summarise_text_columns(table, text_cols)] if text_cols else []
    if numeric_cols:
        summaries.append(ColumnDistributions(table, numeric_cols).summary())
    return union_all(summaries)
