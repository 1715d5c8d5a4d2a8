"""Estimate shuffle partition counts for high-cardinality aggregations, with nearly as many groups as rows.

By default, Spark partially aggregates each input split, which barely reduces the data here, and then runs the final
aggregation over a fixed number of partitions. Repartitioning first, with a partition count proportional to the row
count, keeps each task's hash table small as the table grows.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.functions.columns import column, or_zero

ROWS_PER_TASK = 250_000

# Average number of rows sampled per task. A key with at least a quarter as many samples is considered skewed.
SAMPLES_PER_TASK = 100


class Workload(NamedTuple):
    """The number of tasks a table needs, and its skewed keys (`crowded`), of which there are at most four per task."""

    n_tasks: int
    crowded: list


def estimate_workload(rows: DataFrame, key: str) -> Workload | None:
    """Estimate the task count and skewed keys from a sample. Return None if the input is too small to repartition.

    The estimate only affects partitioning, never the results.
    """
    sample = rows.select(column(key).alias("key")).sample(
        SAMPLES_PER_TASK / ROWS_PER_TASK, seed=0
    )
    skewed_keys_agg = F.collect_list(
        F.when(F.col("count") >= SAMPLES_PER_TASK / 4, F.col("key"))
    )
    n_sampled, skewed_keys = (
        sample.groupBy("key")
        .count()
        .agg(or_zero(F.sum("count")), skewed_keys_agg)
        .first()
    )
    if n_sampled <= SAMPLES_PER_TASK:
        return None
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return Workload(
        max(n_cores, math.ceil(n_sampled / SAMPLES_PER_TASK)), sorted(skewed_keys)
    )
