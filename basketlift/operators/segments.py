"""Behavioural segments: top-quartile clients by spend, inactivity, purchase frequency or product diversity."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.functions.columns import round_to_cents, flag
from basketlift.functions.frames import unpivot_features
from basketlift.operators.quantiles import exact_quantiles

SEGMENT_QUANTILE = 0.75

# Maps each segment flag to the feature it is derived from.
SEGMENTS = {
    "high_value_user": "total_spent",
    "inactive_user": "days_since_last_purchase",
    "frequent_user": "transaction_cnt",
    "diverse_user": "unique_product_cnt",
}


def segment_measure(segment: str) -> Column:
    """Return the expression that is compared with a segment's threshold."""
    feature = SEGMENTS[segment]
    return round_to_cents(feature) if feature == "total_spent" else F.col(feature)


def segment_measures(
    features: DataFrame, segments: Iterable[str] = SEGMENTS
) -> DataFrame:
    """Select each segment's measure as a double column named after the segment."""
    return features.select(
        *(
            segment_measure(segment).cast("double").alias(segment)
            for segment in segments
        )
    )


def compute_segment_thresholds(
    features: DataFrame, segments: Iterable[str] = SEGMENTS, accuracy: int | None = None
) -> dict[str, float | None]:
    """Compute the 75th percentile of each segment's measure over all rows, or None if there are no rows.

    Percentiles are exact by default. With `accuracy` they are approximated in one pass, with rank error 1 / accuracy.
    """
    segments = list(segments)
    measures = segment_measures(features, segments)
    if accuracy is not None:
        estimates = [
            F.percentile_approx(segment, SEGMENT_QUANTILE, accuracy).alias(segment)
            for segment in segments
        ]
        return measures.agg(*estimates).first().asDict()
    results = exact_quantiles(
        unpivot_features(measures, segments), ["feature"], [SEGMENT_QUANTILE]
    )
    return dict.fromkeys(segments) | {
        segment: quantiles.values[0] for (segment,), quantiles in results.items()
    }


def with_segment_flags(
    features: DataFrame, thresholds: Mapping[str, float | None]
) -> DataFrame:
    """Flag the clients at or above each threshold. Ties are all flagged, so a segment may exceed 25% of clients."""
    return features.withColumns(
        {
            segment: flag(segment_measure(segment) >= F.lit(threshold))
            for segment, threshold in thresholds.items()
        }
    )


def segment_counts(feature_store: DataFrame) -> DataFrame:
    """Count the rows inside (`flag` = 1) and outside (`flag` = 0) each `segment`."""
    flags = unpivot_features(feature_store, list(SEGMENTS), as_type="int")
    return flags.groupBy(
        F.col("feature").alias("segment"), F.col("value").alias("flag")
    ).count()
