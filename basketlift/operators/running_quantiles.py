"""Incrementally maintained exact quantiles, whose cost scales with the number of changes rather than dataset size.

The state is a frequency count per value. An update writes only deltas: +1 for each new value and -1 for each value
it replaces. The same deltas are also stored summed per band, a narrow range of values. The band totals are small
in number and identify the band containing a target rank, so only that band's values are read.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, groupby
from operator import itemgetter, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlift.functions.frames import collect_small, unpivot_features, union_all
from basketlift.operators.quantiles import Quantiles, interpolate, logarithmic_bucket

# A band's relative width is about 1/256, so for spend near 10,000 it holds at most 4,000 distinct cent amounts.
BAND_RESOLUTION = 256

# Rows with a null `value` hold the band totals.
SCHEMA = "feature string, band bigint, value double, weight bigint"


def to_weighted_values(df: DataFrame, weight: int) -> DataFrame:
    """Unpivot into (`feature`, `value`) rows, dropping missing values. Use `weight` 1 to add or -1 to retract."""
    return (
        unpivot_features(df, df.columns)
        .dropna()
        .withColumn("weight", F.lit(weight).cast("long"))
    )


def write_count_deltas(changes: Sequence[DataFrame], path: str) -> None:
    """Sum the outputs of `to_weighted_values` per value and band, and write the non-zero deltas to a new directory."""
    banded = union_all(changes).withColumn(
        "band", logarithmic_bucket(F.col("value"), BAND_RESOLUTION).cast("long")
    )
    keys = ["feature", "band", "value"]
    deltas = (
        banded.groupingSets([keys, keys[:2]], *keys)
        .agg(F.sum("weight").alias("weight"))
        .filter("weight != 0")
    )
    deltas.sortWithinPartitions(F.isnotnull("value"), *keys).write.parquet(path)


class ValueCounts:
    """Value frequencies obtained by summing the deltas stored in the given directories."""

    def __init__(self, spark: SparkSession, paths: Sequence[str]) -> None:
        self._rows = spark.read.schema(SCHEMA).parquet(*paths)

    def differences(self) -> DataFrame:
        """Return the stored deltas in `to_weighted_values` format, for compacting several directories into one."""
        return self._rows.filter(F.isnotnull("value")).drop("band")

    def quantile(self, level: float) -> dict[str, Quantiles]:
        """Return the value count and quantile of each non-empty feature, matching `exact_quantiles`."""
        totals = (
            self._rows.filter(F.isnull("value"))
            .groupBy("feature", "band")
            .agg(F.sum("weight").alias("size"))
        )
        counts, locations = {}, {}
        for feature, band_rows in groupby(
            sorted(collect_small(totals.filter("size > 0"), "bands")), itemgetter(0)
        ):
            _, bands, sizes = zip(*band_rows)
            *start_ranks, counts[feature] = accumulate(sizes, initial=0)
            position = level * (counts[feature] - 1)
            for bound, rank in enumerate([math.floor(position), math.ceil(position)]):
                index = bisect_right(start_ranks, rank) - 1
                locations[feature, bound] = (
                    feature,
                    bands[index],
                    rank - start_ranks[index],
                )
        values = self._values_at(set(locations.values())) if locations else {}

        def compute_quantile(feature: str, count: int) -> float:
            return interpolate(
                values[locations[feature, 0]],
                values[locations[feature, 1]],
                level * (count - 1),
            )

        return {
            feature: Quantiles(count, (compute_quantile(feature, count),))
            for feature, count in counts.items()
        }

    def _values_at(
        self, locations: set[tuple[str, int, int]]
    ) -> dict[tuple[str, int, int], float]:
        """Look up the value at each (feature, band, zero-based rank within the band) location."""

        def in_band(feature: str, band: int) -> Column:
            return (F.col("feature") == feature) & (F.col("band") == band)

        df = self._rows.filter(
            F.isnotnull("value") & reduce(or_, (in_band(*key) for *key, _ in locations))
        )
        counts = (
            df.repartition("feature", "band")
            .groupBy("feature", "band", "value")
            .agg(F.sum("weight").alias("n"))
        )
        end = F.sum("n").over(Window.partitionBy("feature", "band").orderBy("value"))
        rank_ranges = counts.select(
            "feature",
            "band",
            "value",
            (end - F.col("n")).alias("start"),
            end.alias("end"),
        )
        predicates = (
            in_band(*key) & (F.col("start") <= rank) & (F.col("end") > rank)
            for *key, rank in locations
        )
        return {
            location: row.value
            for row in collect_small(
                rank_ranges.filter(reduce(or_, predicates)), "ranks"
            )
            for location in locations
            if location[:2] == (row.feature, row.band)
            and row.start <= location[2] < row.end
        }
