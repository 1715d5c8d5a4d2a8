"""Campaign uplift in spend, quantity and transaction count, measured directly from the purchase log."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.functions.aggregates import CONTROL, TREATED, value_for_arm
from basketlift.functions.columns import or_zero
from basketlift.functions.dates import wall_clock
from basketlift.functions.frames import broadcast_if_small, pad_missing_features
from basketlift.sources.scratch import materialize

MEASURES = ("total_trn_sum_from_iss", "total_quantity", "transaction_cnt")


def sales_uplift(
    uplift_train: DataFrame, purchases: DataFrame, cutoff: datetime
) -> DataFrame:
    """For each `measure`, return each arm's size and post-period mean per client, and the difference `effect`.

    The post-period starts at the cutoff. Pre-period purchases explain much of its variance, so `adjusted_effect` and
    its `std_error` compare the arms after a CUPED adjustment, using one regression slope pooled over both arms.
    """
    clients = uplift_train.select("client_id", "treatment_flg").dropna(
        subset="treatment_flg"
    )
    clients = materialize(
        clients.join(_aggregate_pre_post(purchases, cutoff), "client_id", "left").drop(
            "client_id"
        )
    )
    measure_structs = (
        F.struct(
            F.lit(name).alias("feature"),
            or_zero(f"{name}_x").alias("x"),
            or_zero(f"{name}_y").alias("y"),
        )
        for name in MEASURES
    )
    long_df = clients.select("treatment_flg", F.inline(F.array(*measure_structs)))
    slope = or_zero(F.when(F.min("x") < F.max("x"), F.regr_slope("y", "x")))
    slopes = broadcast_if_small(long_df.groupBy("feature").agg(slope.alias("slope")))
    long_df = pad_missing_features(
        long_df.join(slopes, "feature").withColumn("z", F.expr("y - slope * x")),
        MEASURES,
    )

    def aggregate_by_arm(
        agg_func: Callable[[Column], Column], name: str
    ) -> list[Column]:
        return [agg_func(value_for_arm(arm, F.col(name))) for arm in (TREATED, CONTROL)]

    sizes = aggregate_by_arm(F.count, "y")
    means = aggregate_by_arm(F.avg, "y")
    adjusted_means = aggregate_by_arm(F.avg, "z")
    variances = aggregate_by_arm(F.var_samp, "z")
    return long_df.groupBy(F.col("feature").alias("measure")).agg(
        sizes[0].alias("n_treated"),
        sizes[1].alias("n_control"),
        means[0].alias("mean_treated"),
        means[1].alias("mean_control"),
        (means[0] - means[1]).alias("effect"),
        (adjusted_means[0] - adjusted_means[1]).alias("adjusted_effect"),
        F.sqrt(
            F.try_divide(variances[0], sizes[0]) + F.try_divide(variances[1], sizes[1])
        ).alias("std_error"),
    )


def _aggregate_pre_post(purchases: DataFrame, cutoff: datetime) -> DataFrame:
    """Sum each client's pre-period (`_x`) and post-period (`_y`) measures, by transaction first to mitigate skew."""
    is_after = (F.col("transaction_datetime") >= wall_clock(cutoff)).alias("is_after")
    transactions = (
        purchases.filter("client_id IS NOT NULL AND transaction_datetime IS NOT NULL")
        .groupBy("client_id", is_after, "transaction_id")
        .agg(
            F.sum("trn_sum_from_iss").alias("total_trn_sum_from_iss"),
            F.sum("product_quantity").alias("total_quantity"),
        )
        .withColumn("transaction_cnt", F.isnotnull("transaction_id").cast("double"))
    )
    periods = {"x": ~F.col("is_after"), "y": F.col("is_after")}
    return transactions.groupBy("client_id").agg(
        *(
            F.sum(F.when(periods[key], F.col(name))).alias(f"{name}_{key}")
            for name in MEASURES
            for key in periods
        )
    )
