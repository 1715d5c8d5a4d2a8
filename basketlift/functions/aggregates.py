"""Aggregate expressions for comparing two experiment arms, usable in both batch and streaming aggregations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlift.functions.columns import column, or_zero

TREATED, CONTROL = 1, 0
ARM_NAMES = {TREATED: "treated", CONTROL: "control"}


def value_for_arm(
    arm: int, value: Column, treatment_col: str = "treatment_flg"
) -> Column:
    """Return `value` for rows in the given arm and null otherwise, so that aggregates ignore the other rows."""
    return F.when(column(treatment_col) == arm, value)


def conversion_aggregates(outcome: Column) -> list[Column]:
    """Return the `conversion_rate`, `count` and `positives` aggregates over non-null outcomes."""
    return [
        F.avg(outcome).alias("conversion_rate"),
        F.count(outcome).alias("count"),
        or_zero(F.sum(outcome)).alias("positives"),
    ]


def arm_comparison_aggregates(
    treatment_col: str = "treatment_flg",
    target_col: str = "target",
    absent_rate: float | None = None,
) -> list[Column]:
    """Return aggregates for each arm's size and mean outcome, and the difference in means as `uplift`.

    The rate of an empty arm defaults to `absent_rate`.
    """
    treated_rate, control_rate = (
        F.coalesce(
            F.avg(value_for_arm(arm, column(target_col), treatment_col)),
            F.lit(absent_rate),
        )
        for arm in (TREATED, CONTROL)
    )
    return [
        F.count_if(column(treatment_col) == TREATED).alias("n_treated"),
        F.count_if(column(treatment_col) == CONTROL).alias("n_control"),
        treated_rate.alias("rate_treated"),
        control_rate.alias("rate_control"),
        (treated_rate - control_rate).alias("uplift"),
    ]


def standardized_mean_difference(group_a: Column, group_b: Column) -> Column:
    """Return the difference in group means divided by the square root of the average sample variance.

    Each argument holds one group's values and null elsewhere. The result is null if either group is empty, and 0
    if the pooled standard deviation is undefined or zero: a group has one value, or both groups are constant.
    """
    min_count = F.least(F.count(group_a), F.count(group_b))
    # Compare min and max: merging partial variances can give a constant group a tiny non-zero variance.
    both_constant = (F.min(group_a) == F.max(group_a)) & (
        F.min(group_b) == F.max(group_b)
    )
    pooled_stddev = F.sqrt((F.var_samp(group_a) + F.var_samp(group_b)) / 2)
    return (
        F.when(min_count == 0, None)
        .when((min_count == 1) | both_constant, 0.0)
        .otherwise(F.try_divide(F.avg(group_a) - F.avg(group_b), pooled_stddev))
    )
