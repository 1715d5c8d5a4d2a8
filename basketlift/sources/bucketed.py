"""A versioned table that is hash-partitioned by key, so that key lookups read only the matching buckets."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlift.functions.columns import column
from basketlift.sources import files
from basketlift.sources.scratch import temporary_copy
from basketlift.sources.versioned import Commit, VersionedTable

BUCKET_COLUMN = "bucket"


class KeySelection(NamedTuple):
    """A materialized single-column DataFrame of keys, and the buckets they hash to."""

    keys: DataFrame
    buckets: list[int]


class BucketedTable(VersionedTable):
    """A `VersionedTable` in which every part has one directory per non-empty hash bucket of `key`.

    Rows within a bucket are sorted by `sort_cols`, which improves data skipping with Parquet statistics. A table
    must always be opened with the number of buckets it was first written with.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        keep_versions: int,
        key: str,
        n_buckets: int,
        sort_cols: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, table_dir, merge_fn, keep_versions)
        self.key = key
        self.n_buckets = n_buckets
        self._order = list(sort_cols)

    @contextmanager
    def picking(self, keys_df: DataFrame) -> Iterator[KeySelection]:
        """Materialize distinct keys for the duration of a `with` block, collecting their buckets in the same pass.

        Materialized keys have a known size, which Spark uses to decide whether to broadcast them.
        """
        observation = Observation()
        buckets = F.collect_set(self._bucket(keys_df.columns[0])).alias("buckets")
        with temporary_copy(keys_df.observe(observation, buckets)) as materialized_df:
            yield KeySelection(materialized_df, sorted(observation.get["buckets"]))

    def unmerged_of(
        self, selection: KeySelection, commit: Commit | None = None
    ) -> DataFrame:
        """Return the unmerged rows for the selected keys. Files in other buckets are neither read nor listed."""
        commit, bucket_glob = (
            commit or self.required_head(),
            f"{BUCKET_COLUMN}={{{','.join(map(str, selection.buckets))}}}",
        )
        if len(selection.buckets) == self.n_buckets:
            df = self._read_parts(commit, commit.parts)
        else:
            patterns = [
                files.join_path(self.part_folder(part), bucket_glob)
                for part in commit.parts
            ]
            df = self._read_folders(
                commit,
                [
                    pattern
                    for pattern in patterns
                    if files.last_match(self.spark, pattern)
                ],
            )
        return df.join(selection.keys.toDF(self.key), self.key, "left_semi")

    def _write(self, df: DataFrame, path: str) -> None:
        # Rebalancing writes one file for a typical bucket and splits a skewed bucket across several tasks.
        rebalanced_df = df.withColumn(BUCKET_COLUMN, self._bucket(self.key)).hint(
            "rebalance", BUCKET_COLUMN
        )
        # Key lookups use a join, which gets no data skipping within a file, so sorting by key is not worth the cost.
        sorted_df = rebalanced_df.sortWithinPartitions(
            BUCKET_COLUMN, *map(column, self._order)
        )
        writer = sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(BUCKET_COLUMN).parquet(path)

    def _read_parts(self, commit: Commit, parts: list[int]) -> DataFrame:
        return self._read_folders(commit, [self.part_folder(part) for part in parts])

    def _read_folders(self, commit: Commit, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(commit.schema)).parquet(
            *paths, recursiveFileLookup=True
        )

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(column(key)), F.lit(self.n_buckets)).cast("int")
