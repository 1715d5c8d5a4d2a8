"""Feature drift between a model's training data and its current inputs.

Both tables are aggregated to value counts, so even a heavily skewed value collapses to one row. Running totals are
computed within narrow value buckets and offset by the lower buckets' totals, so no task sorts an entire feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlift.errors import InputError
from basketlift.functions.frames import (
    numeric_columns,
    require_columns,
    create_literal_table,
    unpivot_features,
    union_all,
)
from basketlift.operators.quantiles import BUCKET_RESOLUTION, logarithmic_bucket
from basketlift.sources.scratch import materialize_columnar

# Conventional thresholds for the population stability index (PSI).
WATCH_FROM, REFIT_FROM = 0.1, 0.25
# Floating-point sums of money vary with summation order, so values are compared at six decimal places.
PRECISION = 1e6
DATASET_LABELS = ("old", "new")


def drift_report(
    old_df: DataFrame, new_df: DataFrame, features: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compare each feature's exact distribution in `new_df` with its baseline in `old_df`.

    Returns one row per `feature` with the row counts `n_old` and `n_new`, and:

    - `psi`: the population stability index. Numeric values are split into `n_bins` quantile bins of the baseline,
      with ties assigned by midrank. Each category, regardless of cardinality, and null get their own bins. A
      pseudocount of 0.5 is added to every bin in both datasets to keep the index finite.
    - `max_gap`: the Kolmogorov-Smirnov distance between the non-null values; null for categorical features.
    - `novel_share`: the share of new rows outside the baseline range or in an unseen category, where a model
      has to extrapolate.
    - `verdict`: 'stable', 'watch' if PSI >= 0.1, or 'refit' if PSI >= 0.25.

    NaN is treated as null, and rows are not deduplicated. If either table is empty, `psi` and `verdict` are null.
    """
    if not features or n_bins < 2:
        raise InputError("a drift report needs at least one feature and two bins")
    for df, label in zip((old_df, new_df), DATASET_LABELS):
        require_columns(df, features, f"the table of {label} rows")
    numeric_cols = [name for name in numeric_columns(old_df) if name in features]
    categorical_cols = [name for name in features if name not in numeric_cols]
    binned_dfs = (
        [_bin_numeric(_value_counts(old_df, new_df, numeric_cols, "double"), n_bins)]
        if numeric_cols
        else []
    )
    if categorical_cols:
        binned_dfs.append(
            _bin_categorical(_value_counts(old_df, new_df, categorical_cols, "string"))
        )
    requested_features = create_literal_table(
        old_df.sparkSession, [(name,) for name in features], "feature string"
    )
    return requested_features.join(
        _summarise_drift(union_all(binned_dfs)), "feature", "left"
    ).fillna(0, ["n_old", "n_new"])


def _value_counts(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str], as_type: str
) -> DataFrame:
    """Count the `old` and `new` rows per `feature` and `value`."""
    datasets = zip((old_df, new_df), DATASET_LABELS)
    long_df = union_all(
        unpivot_features(df, columns, as_type=as_type).withColumn("side", F.lit(label))
        for df, label in datasets
    )
    if as_type == "double":
        long_df = long_df.withColumn("value", F.rint(F.col("value") * PRECISION))
    return long_df.groupBy("feature", "value").agg(
        *(F.count_if(F.col("side") == label).alias(label) for label in DATASET_LABELS)
    )


def _bin_categorical(counts: DataFrame) -> DataFrame:
    unseen_count = F.expr("if(old = 0 AND value IS NOT NULL, new, 0)")
    return counts.select(
        "feature",
        *DATASET_LABELS,
        unseen_count.alias("novel"),
        F.lit(None).cast("double").alias("gap"),
    )


def _bin_numeric(counts: DataFrame, n_bins: int) -> DataFrame:
    counts = materialize_columnar(counts)
    cumulative_counts = _with_running_totals(counts.filter(F.isnotnull("value")))
    bin_index = F.expr(
        f"least({n_bins} * (2 * old_up_to - old) DIV (2 * greatest(old_total, 1)), {n_bins - 1})"
    )
    non_null_bins = cumulative_counts.groupBy("feature", bin_index.alias("bin")).agg(
        *(F.sum(label).alias(label) for label in DATASET_LABELS),
        F.expr("sum(if(old = 0 AND old_up_to IN (0, old_total), new, 0))").alias(
            "novel"
        ),
        F.expr(
            "max(abs(try_divide(old_up_to, old_total) - try_divide(new_up_to, new_total)))"
        ).alias("gap"),
    )
    return non_null_bins.drop("bin").unionByName(
        _bin_categorical(counts.filter(F.isnull("value")))
    )


def _with_running_totals(counts: DataFrame) -> DataFrame:
    """Add each dataset's inclusive cumulative row count (`*_up_to`) and per-feature total (`*_total`)."""
    bucketed = counts.withColumn(
        "band", logarithmic_bucket(F.col("value"), BUCKET_RESOLUTION)
    )
    feature_window = Window.partitionBy("feature")
    bucket_totals = bucketed.groupBy("feature", "band").agg(
        *(F.sum(label).alias(label) for label in DATASET_LABELS)
    )
    bucket_offsets = bucket_totals.select(
        "feature",
        "band",
        *(
            (F.sum(label).over(feature_window.orderBy("band")) - F.col(label)).alias(
                f"{label}_below"
            )
            for label in DATASET_LABELS
        ),
        *(
            F.sum(label).over(feature_window).alias(f"{label}_total")
            for label in DATASET_LABELS
        ),
    )
    bucket_window = Window.partitionBy("feature", "band").orderBy("value")
    running_totals = {
        f"{label}_up_to": F.col(f"{label}_below") + F.sum(label).over(bucket_window)
        for label in DATASET_LABELS
    }
    return bucketed.join(bucket_offsets, ["feature", "band"]).withColumns(
        running_totals
    )


def _summarise_drift(bins: DataFrame) -> DataFrame:
    # The dataset totals cancel out of the log-ratio terms, so PSI needs no second pass over the bins.
    old_count, new_count = (F.col(label) + 0.5 for label in DATASET_LABELS)
    psi_agg = F.sum(new_count * F.log(new_count / old_count)) / F.sum(
        new_count
    ) - F.sum(old_count * F.log(new_count / old_count)) / F.sum(old_count)
    metrics = bins.groupBy("feature").agg(
        *(F.sum(label).alias(f"n_{label}") for label in DATASET_LABELS),
        F.when((F.sum("old") > 0) & (F.sum("new") > 0), psi_agg).alias("psi"),
        F.max("gap").alias("max_gap"),
        F.try_divide(F.sum("novel"), F.sum("new")).alias("novel_share"),
    )
    psi = F.col("psi")
    verdict = (
        F.when(psi >= REFIT_FROM, "refit")
        .when(psi >= WATCH_FROM, "watch")
        .when(psi < WATCH_FROM, "stable")
    )
    return metrics.withColumn("verdict", verdict)
