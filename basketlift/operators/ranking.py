"""Distributed ranking and running totals in score order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlift.functions.columns import column, or_zero
from basketlift.functions.frames import broadcast_if_small
from basketlift.sources.scratch import materialize


def rank_by_score(
    table: DataFrame,
    score: str = "score",
    key: str = "client_id",
    by: Sequence[str] = (),
    running: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add each row's `rank` within its group, the group size `population`, and the requested running totals.

    Rows are ordered by score descending, with null and NaN scores last and ties broken by key ascending.

    A window over a whole group would run in a single task. Instead, rows are range-partitioned by both score and
    key, so that neither a large group nor a heavily tied score ends up in one partition. Each partition is then
    offset by the totals of the preceding ones. Range boundaries are sampled, so the partitioned data is
    checkpointed: the totals and the rows must use the same partitioning, even after an executor is lost.
    """
    running = running or {}
    sort_order = [
        *map(column, by),
        F.nanvl(column(score), F.lit(None)).desc_nulls_last(),
        column(key),
    ]
    partitioned_df = materialize(
        table.repartitionByRange(*sort_order)
        .sortWithinPartitions(*sort_order)
        .withColumns(
            {
                "_group": F.struct(*map(column, by)) if by else F.lit(0),
                "_slice": F.spark_partition_id(),
                "_row": F.monotonically_increasing_id(),
            }
        )
    )

    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_totals = partitioned_df.groupBy("_group", "_slice").agg(
        F.count("*").alias("_size"),
        F.min("_row").alias("_first_row"),
        *(F.sum(expr).alias(name) for name, expr in running.items()),
    )
    offsets = partition_totals.select(
        "_group",
        "_slice",
        (
            or_zero(F.sum("_size").over(preceding_window)) + 1 - F.col("_first_row")
        ).alias("_row_to_rank"),
        F.sum("_size").over(full_window).alias("_population"),
        *(
            or_zero(F.sum(name).over(preceding_window)).alias(f"_before_{name}")
            for name in running
        ),
    )

    joined_df = partitioned_df.join(broadcast_if_small(offsets), ["_group", "_slice"])
    if running and (n_partitions := partitioned_df.rdd.getNumPartitions()) > 1:
        # Keep one range partition per task; hashing the partition ids would give some tasks several and others none.
        joined_df = joined_df.repartitionById(n_partitions, "_slice")
    window = (
        Window.partitionBy("_group", "_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return joined_df.select(
        *map(column, table.columns),
        (F.col("_row") + F.col("_row_to_rank")).alias("rank"),
        F.col("_population").alias("population"),
        *(
            (F.col(f"_before_{name}") + or_zero(F.sum(expr).over(window))).alias(name)
            for name, expr in running.items()
        ),
    )


def is_in_top_share(share: Column | float) -> Column:
    """Return whether a ranked row is in the top `share` of its group, rounded down to a minimum of one row."""
    return F.col("rank") <= F.greatest(
        F.floor(F.col("population") * F.lit(share).cast("double")), F.lit(1)
    )


def decile() -> Column:
    """Return a ranked row's decile within its group, where 1 is the top decile."""
    return F.expr("int(10 * (rank - 1) DIV population + 1)")
