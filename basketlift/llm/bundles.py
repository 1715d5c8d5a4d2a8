"""Corpus-wide aggregation of high-cardinality keys, such as shingles, that are as numerous as the words themselves.

Shuffling one row per key would move several times the size of the corpus. Instead, documents are hash-partitioned
into bundles of a few megabytes. Each bundle emits a partial aggregate (a report) listing each distinct key once, as
one row of arrays per key bucket. Each bucket merges its reports and returns responses in the same format, which are
then cogrouped with the bundle's documents.

This avoids skew: a key found in a third of all documents is still only one entry per bundle. Bundle assignment
depends only on row contents, so a retried task produces exactly the same output.
"""

from __future__ import annotations

import ctypes
import math
import sys
import threading
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.llm.arrays import (
    find_sorted,
    from_lists,
    parent_indices,
    find_runs,
    tally,
    to_lists,
)
from basketlift.sources.scratch import materialize_columnar

BUNDLE_BYTES = 4 << 20
TEXT_BYTES_PER_BUCKET = 16 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of active `store_and_release` calls and the config value to restore after the last one.
_shuffle_cleanup_refs: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = threading.Lock()
# NumPy allocates through libc, and only glibc provides `malloc_trim` for returning freed memory to the OS.
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


@dataclass(frozen=True)
class DocumentBundles:
    """Documents hash-partitioned into bundles. All steps within one query reuse the same shuffle."""

    rows: DataFrame
    n_buckets: int

    @classmethod
    def of(cls, docs: DataFrame) -> DocumentBundles:
        """Assign rows with `doc_id` and `text` to bundles. Bundle and bucket counts scale with the corpus size."""
        total_bytes = (
            docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[
                0
            ]
            or 0
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        n_bundles, n_buckets = (
            max(parallelism, math.ceil(total_bytes / size))
            for size in (BUNDLE_BYTES, TEXT_BYTES_PER_BUCKET)
        )
        bundle = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_bundles)).cast("int")
        return cls(docs.withColumn("bundle", bundle), n_buckets)

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply a function to the documents of each bundle."""
        # Spark inspects the parameter count and would mistake a method's `self` for the grouping key parameter.
        return self.rows.groupBy("bundle").applyInArrow(
            lambda docs: _call_and_trim(func, docs), schema
        )

    def apply_with(
        self,
        responses_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema,
    ) -> DataFrame:
        """Apply a function to the documents of each bundle, cogrouped with that bundle's responses."""
        cogrouped = self.rows.groupBy("bundle").cogroup(responses_df.groupBy("bundle"))
        return cogrouped.applyInArrow(
            lambda docs, responses: _call_and_trim(func, docs, responses), schema
        )


@dataclass(frozen=True)
class KeyIncidence:
    """Sparse document-key incidence of a bundle: distinct (`rows`, `codes`) pairs, where codes index into `keys`."""

    keys: np.ndarray
    rows: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, hashes: np.ndarray) -> KeyIncidence:
        """Build from key occurrences, dropping duplicates. Keys are sorted ascending, and pairs are sorted by row."""
        keys, codes = np.unique(hashes, return_inverse=True)
        pairs, _ = tally(rows << 32 | codes)
        return cls(keys, pairs >> 32, pairs & 0xFFFFFFFF)


@dataclass(frozen=True)
class DocumentFrequencies:
    """Log document frequency of each key: floor(log2(number of documents containing the key)).

    Keys are truncated to 32 bits within their bucket. Hash collisions therefore inflate the count for about one key
    in a thousand, but counts are never too low and are consistent across bundles.
    """

    SCHEMA = "bundle int, bucket int, keys array<int>, values array<int>"
    ANSWER_SCHEMA = "bundle int, bucket int, keys array<int>, values array<byte>"

    n_buckets: int

    def report(self, docs: pa.Table, incidence: KeyIncidence) -> pa.Table:
        """Return the partial document counts for one bundle."""
        short_keys = self._shorten(incidence.keys)
        counts = np.bincount(incidence.codes)
        return _report(
            docs, short_keys >> 32, short_keys.astype(np.int32), counts.astype(np.int32)
        )

    def answers(self, reports_df: DataFrame) -> DataFrame:
        """Aggregate reports into log document frequencies, omitting single-document keys (the vast majority)."""

        def sum_counts(reports: pa.Table) -> pa.Table:
            totals = _reduce_by_key(reports, np.add)
            return _build_response(reports, np.log2(totals).astype(np.int8), totals > 1)

        return reports_df.groupBy("bucket").applyInArrow(
            lambda reports: _call_and_trim(sum_counts, reports), self.ANSWER_SCHEMA
        )

    def look_up(self, responses: pa.Table, keys: np.ndarray) -> np.ndarray:
        """Return the log document frequency of each key the bundle reported; 0 means a single document."""
        key_suffixes, lengths = from_lists(responses["keys"])
        response_keys = np.repeat(
            responses["bucket"].to_numpy().astype(np.int64), lengths
        ) << 32 | key_suffixes.view(np.uint32)
        return _lookup(
            response_keys,
            from_lists(responses["values"])[0],
            self._shorten(keys),
            default=0,
        )

    def _shorten(self, keys: np.ndarray) -> np.ndarray:
        """Scale hashes down to a bucket id followed by 32 bits, preserving their order."""
        return (keys // np.uint64(math.ceil(2**32 / self.n_buckets))).astype(np.int64)


def store_and_release(result: DataFrame) -> DataFrame:
    """Materialize the result of corpus-sized shuffles and have Spark delete the shuffle files immediately.

    Spark otherwise keeps them until garbage collection finds them unreferenced. The cleanup config is session-wide,
    so it is restored when the last concurrent call finishes. A query started by another thread in the meantime also
    has its shuffle files deleted on completion, which does not affect results.
    """
    spark = result.sparkSession
    with _shuffle_cleanup_lock:
        ref_count, original_value = _shuffle_cleanup_refs.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP),
        )
        _shuffle_cleanup_refs[spark] = ref_count + 1, original_value
        spark.conf.set(SHUFFLE_CLEANUP, True)
    try:
        return materialize_columnar(result)
    finally:
        with _shuffle_cleanup_lock:
            ref_count, _ = _shuffle_cleanup_refs.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_refs[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(SHUFFLE_CLEANUP, original_value)


def _call_and_trim(func: Callable[..., pa.Table], *tables: pa.Table) -> pa.Table:
    """Call a function, then release the memory of its temporary arrays to the OS.

    Spark reuses Python workers, and Arrow and NumPy each retain freed memory in their own allocator. Without
    trimming, a worker would hold the sum of both peaks through all later jobs.
    """
    result = func(*tables)
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(ctypes.c_size_t(0))
    return result


def _report(
    docs: pa.Table, buckets: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> pa.Table:
    """Build a report with one row per bucket. Entries must be sorted by bucket."""
    starts, lengths = find_runs(buckets)
    return pa.table(
        {
            "bundle": pa.repeat(docs["bundle"][0], len(starts)),
            "bucket": buckets[starts].astype(np.int32),
            "keys": to_lists(keys, lengths),
            "values": to_lists(values, lengths),
        }
    )


def _reduce_by_key(reports: pa.Table, reducer: np.ufunc) -> np.ndarray:
    """Reduce one bucket's reports by key and return, for each entry, the aggregate of its key."""
    keys = from_lists(reports["keys"])[0]
    values = from_lists(reports["values"])[0].astype(np.int64)
    order = np.argsort(keys)
    starts, run_lengths = find_runs(keys[order])
    values[order] = np.repeat(reducer.reduceat(values[order], starts), run_lengths)
    return values


def _build_response(
    reports: pa.Table, values: np.ndarray, mask: np.ndarray
) -> pa.Table:
    """Return one bucket's reports with their values replaced, keeping only the entries selected by `mask`."""
    keys, lengths = from_lists(reports["keys"])
    lengths = np.bincount(parent_indices(lengths)[mask], minlength=len(reports))
    columns = {
        "keys": to_lists(keys[mask], lengths),
        "values": to_lists(values[mask], lengths),
    }
    return pa.table(
        {"bundle": reports["bundle"], "bucket": reports["bucket"], **columns}
    ).filter(lengths > 0)


def _lookup(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: int
) -> np.ndarray:
    order = np.argsort(keys)
    return np.append(values[order], default)[find_sorted(keys[order], query_keys)]
