"""Tiled all-pairs partitioning: co-locate every pair of rows in a group while bounding its rows per task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.llm.arrays import find_runs
from basketlift.sources.scratch import materialize_columnar

TILE_COLUMNS = ("low_part", "high_part")


def partition_into_tiles(
    df: DataFrame, group_cols: Sequence[str], hash_cols: Sequence[str], part_rows: int
) -> DataFrame:
    """Repartition each group into tiles, keeping each tile's rows contiguous within one partition.

    Each group is hash-partitioned on `hash_cols` into parts of about `part_rows` rows, and every pair of parts forms
    a tile. Adds the row's own `part` and its tile's `low_part` and `high_part`. Most groups fit in a single tile.
    """
    part_counts = df.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / part_rows).cast("int").alias("n_parts")
    )
    large_groups = materialize_columnar(part_counts.filter("n_parts > 1"))
    n_parts = F.coalesce("n_parts", F.lit(1))
    replicated = df.join(large_groups, list(group_cols), "left").select(
        *df.columns,
        F.pmod(F.xxhash64(*hash_cols), n_parts).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("other_part"),
    )
    tile_exprs = {
        "low_part": F.least("part", "other_part"),
        "high_part": F.greatest("part", "other_part"),
    }
    return (
        replicated.withColumns(tile_exprs)
        .drop("other_part")
        .repartition(*group_cols, *TILE_COLUMNS)
        .sortWithinPartitions(*group_cols, *TILE_COLUMNS)
    )


def rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], group_cols: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch a partition of `partition_into_tiles` output on tile boundaries, yielding each batch and its tile sizes."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        starts, sizes = find_runs(
            *(rows[name].to_numpy() for name in (*group_cols, *TILE_COLUMNS))
        )
        pending = [rows[starts[-1] :]]
        if len(starts) > 1:
            yield rows[: starts[-1]], sizes[:-1]
    for rows in pending:
        yield rows, np.array([len(rows)])
