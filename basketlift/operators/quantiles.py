"""Exact distributed quantiles by iterative histogram refinement, without sorting the input.

Spark's `percentile` collects all distinct values of a group in a single task. This module instead counts values in
narrow buckets using map-side aggregation. The counts identify the bucket containing a target rank, and only that
bucket is subdivided in the next pass. A rank is resolved once it is the first or last in its bucket, or the bucket
contains a single distinct value. One or two passes are typical; five are enough for any doubles.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlift.functions.columns import or_zero, sql_double
from basketlift.functions.frames import collect_small, create_literal_table

# Each pass narrows the search range around a target value by this factor.
BUCKET_RESOLUTION = 4096

# Exceeds the absolute natural logarithm of any positive finite double.
_LOG_OFFSET = 750

_RANGE_SCHEMA = "total bigint, skipped bigint, low double, high double"


class Quantiles(NamedTuple):
    """A group's value count and its quantiles, in the order requested."""

    count: int
    values: tuple[float, ...]


class _Bucket(NamedTuple):
    """A histogram bucket: values `low` to `high`, at zero-based ranks `first` to `last` of the group's `total`."""

    group: tuple
    total: int
    first: int
    last: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at a rank in this bucket, or None if the bucket's min and max do not determine it."""
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.last else None


def exact_quantiles(
    values: DataFrame, by: Sequence[str], levels: Sequence[float]
) -> dict[tuple, Quantiles]:
    """Compute per-group quantiles of the double column `value`, interpolated linearly at position level * (n - 1).

    An optional `weight` column gives each row's frequency. Rows with a null or NaN value or a null key are ignored,
    and groups with no values are omitted. `by` must contain at least one grouping key. Groups may be of any size, but
    their number must be small. The input is scanned once per pass and must not change between passes.
    """
    value = F.col("value")
    weight = F.col("weight") if "weight" in values.columns else F.lit(1)
    values = values.select(*by, "value", weight.alias("weight")).dropna(
        subset=[*by, "value"]
    )
    range_schema = StructType(
        [*values.select(*by).schema, *StructType.fromDDL(_RANGE_SCHEMA)]
    )

    candidates = values.withColumns(
        {
            "bucket": logarithmic_bucket(value, BUCKET_RESOLUTION),
            "skipped": F.lit(0),
            "total": F.lit(None).cast("long"),
        }
    )
    totals: dict[tuple, int] = {}
    resolved: dict[tuple[tuple, int], float] = {}
    while True:
        unresolved = set()
        for bucket in _buckets_holding(candidates, by, levels):
            totals[bucket.group] = bucket.total
            for rank in _get_required_ranks(bucket, levels):
                if (rank_value := bucket.value_at(rank)) is None:
                    unresolved.add(bucket)
                else:
                    resolved[bucket.group, rank] = rank_value
        if not unresolved:
            break
        ranges = [
            (*bucket.group, bucket.total, bucket.first, bucket.low, bucket.high)
            for bucket in unresolved
        ]
        min_value = min(bucket.low for bucket in unresolved)
        max_value = max(bucket.high for bucket in unresolved)
        candidates = (
            values.filter(value.between(min_value, max_value))
            .join(
                F.broadcast(
                    create_literal_table(values.sparkSession, ranges, range_schema)
                ),
                list(by),
            )
            .filter("value BETWEEN low AND high")
            .withColumn(
                "bucket",
                F.expr(f"floor((value - low) / (high - low) * {BUCKET_RESOLUTION})"),
            )
        )

    def interpolate_at(group: tuple, position: float) -> float:
        return interpolate(
            resolved[group, math.floor(position)],
            resolved[group, math.ceil(position)],
            position,
        )

    return {
        group: Quantiles(
            total, tuple(interpolate_at(group, level * (total - 1)) for level in levels)
        )
        for group, total in totals.items()
    }


def interpolate(lower: float, upper: float, position: float) -> float:
    """Interpolate linearly between the values at the floor and ceiling of a fractional rank."""
    return (
        lower
        if lower == upper
        else lower + (upper - lower) * (position - math.floor(position))
    )


def logarithmic_bucket(value: Column, resolution: int) -> Column:
    """Return a log-scale bucket index, non-decreasing in `value`, with `resolution` buckets per factor of e."""
    return or_zero(
        F.signum(value) * F.floor((F.log(F.abs(value)) + _LOG_OFFSET) * resolution)
    )


def quantile_table(
    values: DataFrame, by: Sequence[str], levels: dict[str, float]
) -> DataFrame:
    """Return `exact_quantiles` as a broadcast lookup table: group keys, count `n` and one column per named level."""
    schema = StructType([*values.select(*by).schema]).add("n", "long")
    for name in levels:
        schema = schema.add(name, "double")
    quantiles_by_group = exact_quantiles(values, by, list(levels.values()))
    rows = [
        (*group, quantiles.count, *quantiles.values)
        for group, quantiles in quantiles_by_group.items()
    ]
    return F.broadcast(create_literal_table(values.sparkSession, rows, schema))


def _get_required_ranks(bucket: _Bucket, levels: Sequence[float]) -> set[int]:
    positions = [level * (bucket.total - 1) for level in levels]
    ranks = {*map(math.floor, positions), *map(math.ceil, positions)}
    return {rank for rank in ranks if bucket.first <= rank <= bucket.last}


def _buckets_holding(
    candidates: DataFrame, by: Sequence[str], levels: Sequence[float]
) -> list[_Bucket]:
    """Build a histogram of each search range and collect the buckets containing target ranks, at most two per level.

    The `skipped` column is the number of values below the search range.
    """
    range_window = Window.partitionBy(*by, "skipped").orderBy("bucket")
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = (
        candidates.groupBy(*by, "total", "skipped", "bucket")
        .agg(
            F.sum("weight").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumns(
            {
                "total": F.coalesce("total", F.sum("size").over(full_window)),
                "last": F.col("skipped") + F.sum("size").over(running_window) - 1,
            }
        )
        .withColumn("first", F.expr("last - size + 1"))
        .filter(_contains_quantile_rank(levels))
        .select(F.struct(*by), "total", "first", "last", "low", "high")
    )
    return [
        _Bucket(tuple(group), *stats)
        for group, *stats in collect_small(buckets, "quantiles")
    ]


def _contains_quantile_rank(levels: Sequence[float]) -> Column:
    positions = [f"{sql_double(level)} * (total - 1)" for level in levels]
    return F.expr(
        " OR ".join(
            f"(first <= ceil({position}) AND floor({position}) <= last)"
            for position in positions
        )
    )
