"""Comparisons of the treated and control arms: sizes, conversion, observed uplift and covariate balance."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.functions.aggregates import (
    CONTROL,
    TREATED,
    arm_comparison_aggregates,
    conversion_aggregates,
    standardized_mean_difference,
)
from basketlift.functions.columns import column, flag
from basketlift.functions.frames import unpivot_features, pad_missing_features
from basketlift.operators.clients import infer_cutoff, with_tenure
from basketlift.operators.quantiles import quantile_table
from basketlift.sources.scratch import materialize

# The client attributes on which the arms are compared.
COVARIATES = (
    "age",
    "days_since_first_issue",
    "days_since_first_redeem",
    "has_redeem_history",
)

# Conventional standardised mean difference above which two groups are considered imbalanced.
SMD_THRESHOLD = 0.1


def experiment_frame(
    uplift_train: DataFrame, clients: DataFrame, cutoff: datetime | None = None
) -> DataFrame:
    """Join the experiment's clients to their raw attributes and add tenure features, without imputation.

    If no cutoff is given, it is inferred from the experiment's clients only.
    """
    joined_df = materialize(uplift_train.join(clients, "client_id", "left"))
    return with_tenure(joined_df, cutoff or infer_cutoff(joined_df)).drop(
        "issue_to_redeem_days"
    )


def filter_labelled(
    df: DataFrame, treatment: str = "treatment_flg", target: str = "target"
) -> DataFrame:
    """Keep the rows where both treatment and target are non-null."""
    return df.filter(column(treatment).isNotNull() & column(target).isNotNull())


def treatment_distribution(
    df: DataFrame, treatment: str = "treatment_flg"
) -> DataFrame:
    """Return the row `count` and `share` per arm. Rows with a null treatment form their own group."""
    arm_counts = df.groupBy(column(treatment)).count()
    return arm_counts.withColumn(
        "share", F.col("count") / arm_counts.agg(F.sum("count")).scalar()
    )


def conversion_by_group(
    df: DataFrame, treatment: str = "treatment_flg", target: str = "target"
) -> DataFrame:
    """Return `conversion_rate`, `count` and `positives` per arm, ignoring null treatments and targets."""
    return (
        df.filter(column(treatment).isNotNull())
        .groupBy(column(treatment))
        .agg(*conversion_aggregates(column(target)))
    )


def observed_uplift(
    df: DataFrame,
    by: Sequence[str] = (),
    treatment: str = "treatment_flg",
    target: str = "target",
) -> DataFrame:
    """Compute the treated minus control conversion rate, overall or per group; null if either arm is empty."""
    return df.groupBy(*map(column, by)).agg(
        *arm_comparison_aggregates(treatment, target)
    )


def uplift_by_value(
    df: DataFrame, columns: Sequence[str], as_type: str = "int"
) -> DataFrame:
    """Compute observed uplift per `feature` and `value` for the given columns in a single pass."""
    return observed_uplift(
        unpivot_features(df, columns, ["treatment_flg", "target"], as_type),
        ["feature", "value"],
    )


def uplift_by_quartile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute observed uplift per `feature` and `quartile`. Tied values fall in the same quartile."""
    label_cols = ["treatment_flg", "target"]
    long_df = unpivot_features(
        materialize(df.select(*label_cols, *map(column, columns))), columns, label_cols
    ).dropna(subset="value")
    edges = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    quartile = sum((flag(F.col(edge) < F.col("value")) for edge in edges), F.lit(1))
    binned_df = long_df.join(
        quantile_table(long_df, ["feature"], edges), "feature"
    ).withColumn("quartile", quartile)
    return observed_uplift(binned_df, ["feature", "quartile"])


def category_by_treatment(
    df: DataFrame, category: str, treatment: str = "treatment_flg"
) -> DataFrame:
    """Return each category's `count` and `share` within each arm, excluding rows with a null category or arm."""
    keys = [column(treatment), column(category)]
    counts = df.select(*keys).dropna().groupBy(*keys).count()
    arm_sizes = counts.groupBy(column(treatment)).agg(F.sum("count").alias("arm_size"))
    return counts.join(arm_sizes, treatment).select(
        *keys, "count", F.expr("count / arm_size").alias("share")
    )


def compare_groups(
    df: DataFrame, columns: Sequence[str], **groups: Column
) -> DataFrame:
    """Compare two groups of rows on the given numeric columns, returning one row per `feature`.

    Two keyword arguments map the group names to their filter conditions. The result has `n_` and `mean_` columns
    per group, the standardised mean difference `smd` of the first against the second, `abs_smd`, and `imbalanced`.
    """
    membership_flags = {
        f"_in_{group}": condition for group, condition in groups.items()
    }
    long_df = pad_missing_features(
        unpivot_features(
            df.withColumns(membership_flags), columns, list(membership_flags)
        ),
        columns,
    )
    group_values = {
        group: F.when(F.col(flag_col), F.col("value"))
        for group, flag_col in zip(groups, membership_flags)
    }
    report = long_df.groupBy("feature").agg(
        *(F.count(value).alias(f"n_{group}") for group, value in group_values.items()),
        *(F.avg(value).alias(f"mean_{group}") for group, value in group_values.items()),
        standardized_mean_difference(*group_values.values()).alias("smd"),
    )
    is_imbalanced = F.coalesce(F.abs("smd") > SMD_THRESHOLD, F.lit(False))
    return report.withColumns({"abs_smd": F.abs("smd"), "imbalanced": is_imbalanced})


def balance_report(
    df: DataFrame, columns: Sequence[str], treatment: str = "treatment_flg"
) -> DataFrame:
    """Check the randomisation by running `compare_groups` on the treated and control arms."""
    arm = column(treatment)
    return compare_groups(df, columns, treated=arm == TREATED, control=arm == CONTROL)
