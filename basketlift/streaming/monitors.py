"""Monitoring reports that are updated incrementally as data arrives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlift.functions.aggregates import CONTROL, TREATED, value_for_arm
from basketlift.functions.columns import column, or_zero
from basketlift.functions.frames import union_all
from basketlift.settings import DEFAULT_SETTINGS, Settings
from basketlift.sources.files import join_path
from basketlift.sources.versioned import VersionedTable
from basketlift.streaming.runner import look_up, start_query


class MissingValueMonitor:
    """Tracks null counts per purchase date and column, to catch a broken feed early.

    The stored report doubles as the state, and each batch's counts are added to it. A streaming aggregation would
    need one state store per shuffle partition for these few rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self._report = VersionedTable(
            spark,
            join_path(folder, "missing_by_day"),
            keep_versions=settings.keep_versions,
        )

    def start(self, purchases: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Rows without a timestamp are grouped under a null date."""
        return start_query(purchases, self._count, self._report.folder, every)

    def read(self) -> DataFrame:
        """Return the report as of the last completed batch."""
        return self._report.read()

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        null_counts = [
            F.count_if(column(name).isNull()).alias(name) for name in batch_df.columns
        ]
        counts_df = (
            batch_df.groupBy(
                F.col("transaction_datetime").cast("date").alias("purchase_date")
            )
            .agg(F.count("*").alias("n_rows"), *null_counts)
            .unpivot(["purchase_date", "n_rows"], None, "feature", "missing")
        )
        previous = [self.read()] if self._report.head() else []
        report_df = (
            union_all([counts_df, *previous])
            .groupBy("purchase_date", "feature")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("missing").alias("missing"))
        )
        self._report.replace(
            report_df.withColumn("missing_ratio", F.expr("missing / n_rows")), batch_id
        )


class ExperimentMonitor:
    """Tracks conversion and mean age per arm of a running campaign, plus the uplift and age balance of arm 1 vs. arm 0.

    The stored report also holds each arm's age dispersion statistics, so it doubles as the state.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self._report = VersionedTable(
            spark,
            join_path(folder, "experiment_status"),
            keep_versions=settings.keep_versions,
        )

    def start(
        self, outcomes: DataFrame, clients: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. `outcomes` is a stream of client, arm and outcome; `clients` is a static table."""

        def update_report(batch_df: DataFrame, batch_id: int) -> None:
            stats_df = _aggregate_arm_stats(
                look_up(batch_df, clients.select("client_id", "age"))
            )
            previous = [self._report.read()] if self._report.head() else []
            self._report.replace(
                _add_arm_comparisons(
                    _merge_arm_stats(union_all([stats_df, *previous]))
                ),
                batch_id,
            )

        return start_query(
            outcomes.dropna(subset="treatment_flg"),
            update_report,
            self._report.folder,
            every,
        )

    def read(self) -> DataFrame:
        """Return the report as of the last completed batch."""
        return self._report.read().drop("n_ages", "age_squares", "youngest", "oldest")


def _aggregate_arm_stats(clients: DataFrame) -> DataFrame:
    """Aggregate counts and age statistics per arm. `age_squares` is the sum of squared deviations from the mean."""
    return clients.groupBy("treatment_flg").agg(
        F.count("*").alias("n_clients"),
        F.count("target").alias("count"),
        or_zero(F.sum("target")).alias("positives"),
        F.avg("age").alias("mean_age"),
        F.count("age").alias("n_ages"),
        (F.var_pop("age") * F.count("age")).alias("age_squares"),
        F.min("age").alias("youngest"),
        F.max("age").alias("oldest"),
    )


def _merge_arm_stats(partial_stats_df: DataFrame) -> DataFrame:
    """Merge partial aggregates from `_aggregate_arm_stats` and add the conversion rate."""
    arm_window = Window.partitionBy("treatment_flg")
    pooled_mean = F.try_divide(
        F.sum(F.expr("mean_age * n_ages")).over(arm_window),
        F.sum("n_ages").over(arm_window),
    )
    return (
        partial_stats_df.withColumn("pooled_mean", pooled_mean)
        .groupBy("treatment_flg")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_clients", "count", "positives")),
            F.try_divide(F.sum("positives"), F.sum("count")).alias("conversion_rate"),
            F.max("pooled_mean").alias("mean_age"),
            F.sum("n_ages").alias("n_ages"),
            F.expr("sum(age_squares + n_ages * pow(mean_age - pooled_mean, 2))").alias(
                "age_squares"
            ),
            F.min("youngest").alias("youngest"),
            F.max("oldest").alias("oldest"),
        )
    )


def _add_arm_comparisons(stats_df: DataFrame) -> DataFrame:
    """Add the uplift and standardised mean age difference of treatment vs. control, as defined in the batch reports."""

    def get_arm_values(sql_expr: str) -> list[Column]:
        return [
            F.max(value_for_arm(arm, F.expr(sql_expr))).over(Window.partitionBy())
            for arm in (TREATED, CONTROL)
        ]

    rates = get_arm_values("conversion_rate")
    means = get_arm_values("mean_age")
    variances = get_arm_values(
        "if(n_ages < 2, NULL, if(youngest = oldest, 0, age_squares / (n_ages - 1)))"
    )
    mean_diff = means[0] - means[1]
    smd = F.when(
        mean_diff.isNotNull(),
        or_zero(F.try_divide(mean_diff, F.sqrt((variances[0] + variances[1]) / 2))),
    )
    return stats_df.withColumns(
        {"observed_uplift": rates[0] - rates[1], "age_smd": smd}
    )
