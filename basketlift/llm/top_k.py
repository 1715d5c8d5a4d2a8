"""Exact top-k maximum inner product search over any number of queries and vectors.

Queries are partitioned into blocks and vectors into shards, and each task handles one block and one shard. It
multiplies them tile by tile, keeping only each query's top k per tile. The per-shard lists are then merged by tree
aggregation. Nothing is broadcast or collected, and a pair only becomes a row if it is in the query's top k for that
shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.errors import InputError
from basketlift.functions.frames import union_all
from basketlift.llm.arrays import (
    from_lists,
    list_offsets,
    concat_ranges,
    find_runs,
    to_lists,
    to_structs,
)
from basketlift.llm.bundles import store_and_release
from basketlift.llm.integer_vectors import VectorStats, quantise, require_64_bits

# A tile's scores take 2 to 4 MB, so they stay in the CPU cache during top-k selection.
TILE_QUERIES, TILE_VECTORS = 256, 2048
# Number of per-shard lists merged at a time for each query.
FAN_IN = 32
# Scores are negated so that an ascending sort puts the highest score first and breaks ties by id.
TOP_K_LISTS_SCHEMA = (
    "query_id long, shard long, best array<struct<negated long, vec_id long>>"
)


class Hits(NamedTuple):
    """Scored (query, vector) pairs."""

    queries: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def best_of(cls, partial_hits: list[Hits], k: int) -> Hits:
        """Merge partial results into the top `k` hits per query, ordered by query and rank."""
        merged = cls(
            *(
                np.concatenate(
                    [np.empty(0, np.int64), *(hits[i] for hits in partial_hits)]
                )
                for i in range(3)
            )
        )
        order = np.lexsort((merged.vec_ids, -merged.scores, merged.queries))
        starts, lengths = find_runs(merged.queries[order])
        return cls(
            *(
                values[order[concat_ranges(starts, np.minimum(lengths, k))]]
                for values in merged
            )
        )


def top_k_search(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int = 5,
    scale: float = 256,
    skip_own_id: bool = True,
    part_rows: int = 1 << 16,
    blocks_per_pass: int = 2,
) -> DataFrame:
    """Find the top `k` embeddings by inner product for each query, quantising both sides as floor(scale * x).

    Both inputs need `vec_id` and `embedding` columns. Returns `query_id`, `rank` (1-based), `vec_id` and the exact
    `score`. Ties are broken by the smaller `vec_id`. If there are fewer than `k` candidates, all are returned. With
    `skip_own_id`, embeddings with the same id as the query are excluded from its results.

    Blocks and shards have about `part_rows` rows. Each block needs its own shuffled copy of the vectors, so blocks
    are processed `blocks_per_pass` at a time, and each pass frees its disk space before the next. Neither setting
    affects the result.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Shorter vectors are treated
    as zero-padded, so an empty vector scores 0. Exact duplicate rows are deduplicated. Different vectors with the
    same id are separate candidates, but share one result list as queries. Other columns are ignored, and the result
    is empty if either input is empty. Raises `InputError` if a score could overflow 64 bits.
    """
    if min(k, part_rows, blocks_per_pass) < 1:
        raise InputError("k, part_rows and blocks_per_pass must be at least 1")
    query_df, vector_df = (
        store_and_release(quantise(df, scale).dropna(subset="vec_id").distinct())
        for df in (queries, embeddings)
    )
    query_stats = VectorStats.of(query_df)
    vector_stats = VectorStats.of(vector_df)
    searcher = _ShardSearcher(
        k, skip_own_id, _select_exact_dtype(query_stats.radius * vector_stats.radius)
    )
    parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
    blocks = range(max(1, math.ceil(query_stats.n_vectors / part_rows)))
    shards = range(max(parallelism, math.ceil(vector_stats.n_vectors / part_rows)))
    query_df, vector_df = _partition_vectors(
        query_df, query_stats, "block", blocks
    ), _partition_vectors(vector_df, vector_stats, "shard", shards)

    def search_blocks(block_ids: range) -> DataFrame:
        replicated_queries = query_df.filter(
            F.col("block").between(block_ids[0], block_ids[-1])
        ).withColumn("shard", _explode_partition_ids(shards))
        replicated_vectors = vector_df.withColumn(
            "block", _explode_partition_ids(block_ids)
        )
        cogrouped = replicated_queries.groupBy("block", "shard").cogroup(
            replicated_vectors.groupBy("block", "shard")
        )
        top_k_lists = cogrouped.applyInArrow(
            lambda block, shard: searcher.lists(block, shard), TOP_K_LISTS_SCHEMA
        )
        return store_and_release(merge_top_k_lists(top_k_lists, len(shards), k))

    pass_results = [
        search_blocks(blocks[start : start + blocks_per_pass])
        for start in blocks[::blocks_per_pass]
    ]
    top_k_lists = union_all(
        df.withColumn("shard", F.lit(i)) for i, df in enumerate(pass_results)
    )
    ranked = merge_top_k_lists(top_k_lists, len(pass_results), k).select(
        "query_id", F.posexplode("best").alias("place", "hit")
    )
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "-hit.negated AS score"
    )


def merge_top_k_lists(top_k_lists: DataFrame, n_shards: int, k: int) -> DataFrame:
    """Merge per-shard top-k lists into one list per query, `FAN_IN` shards at a time to bound group size."""
    merged_top_k = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    while n_shards > 1:
        top_k_lists = top_k_lists.groupBy(
            "query_id", F.expr(f"shard DIV {FAN_IN}").alias("shard")
        ).agg(merged_top_k)
        n_shards = math.ceil(n_shards / FAN_IN)
    return top_k_lists.drop("shard")


@dataclass(frozen=True)
class _ShardSearcher:
    """Searches one shard of vectors for one block of queries within a single task."""

    k: int
    skip_own_id: bool
    number_type: type

    def lists(self, block: pa.Table, shard: pa.Table) -> pa.Table:
        """Return this shard's top-k list for each query that has at least one hit."""
        tiles = list(self._matrices(shard, TILE_VECTORS))
        hits = Hits.best_of(
            [
                self._scan(*query_tile, tiles)
                for query_tile in self._matrices(block, TILE_QUERIES)
            ],
            self.k,
        )
        starts, lengths = find_runs(hits.queries)
        top_k_lists = to_lists(
            to_structs(negated=-hits.scores, vec_id=hits.vec_ids), lengths
        )
        return pa.table(
            {
                "query_id": hits.queries[starts],
                "shard": block["shard"][: len(starts)],
                "best": top_k_lists,
            }
        )

    def _scan(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        tiles: list[tuple[np.ndarray, np.ndarray]],
    ) -> Hits:
        """Score queries against every tile, skipping selection for queries whose top k the tile cannot improve."""
        top_hits = Hits.best_of([], self.k)
        thresholds = np.full(len(queries), _dtype_min(self.number_type))
        for vec_ids, vectors in tiles:
            n_dims = min(queries.shape[1], vectors.shape[1])
            scores = queries[:, :n_dims] @ vectors[:, :n_dims].T
            active_rows = np.flatnonzero(scores.max(axis=1) >= thresholds)
            tile_hits = self._select(
                scores[active_rows], query_ids[active_rows], vec_ids
            )
            top_hits = Hits.best_of(
                [top_hits, tile_hits._replace(queries=active_rows[tile_hits.queries])],
                self.k,
            )
            starts, lengths = find_runs(top_hits.queries)
            kth_indices = starts[lengths == self.k] + self.k - 1
            thresholds[top_hits.queries[kth_indices]] = top_hits.scores[kth_indices]
        return top_hits._replace(queries=query_ids[top_hits.queries])

    def _select(
        self, scores: np.ndarray, query_ids: np.ndarray, vec_ids: np.ndarray
    ) -> Hits:
        """Select each row's scores above its k-th largest, plus the first `k` ties with it, without sorting."""
        sentinel = _dtype_min(self.number_type)
        kth_index = max(len(vec_ids) - self.k, 0)
        if self.skip_own_id:
            scores[query_ids[:, None] == vec_ids] = sentinel
        kth_scores = np.partition(scores, kth_index, axis=1)[:, [kth_index]]
        is_tied = (scores == kth_scores) & (kth_scores > sentinel)
        rows, columns = np.nonzero(
            (scores > kth_scores)
            | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= self.k))
        )
        return Hits(rows, vec_ids[columns], scores[rows, columns].astype(np.int64))

    def _matrices(
        self, rows: pa.Table, max_rows: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (ids, matrix) tiles of up to `max_rows` equal-length vectors, each sorted by id."""
        ids, (values, lengths) = rows["vec_id"].to_numpy(), from_lists(rows["vector"])
        order = np.lexsort((ids, lengths))
        offsets = list_offsets(lengths)
        for start, count in zip(*find_runs(lengths[order])):
            for indices in np.array_split(
                order[start : start + count], math.ceil(count / max_rows)
            ):
                yield ids[indices], values[
                    offsets[indices, None] + np.arange(lengths[indices[0]])
                ].astype(self.number_type)


def _select_exact_dtype(bound: float) -> type:
    """Return the fastest dtype that exactly represents every integer up to `bound`, and hence every partial sum."""
    require_64_bits(bound, "an inner product")
    return np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64


def _dtype_min(dtype: type) -> np.number:
    return dtype(np.iinfo(np.int64).min if dtype is np.int64 else -np.inf)


def _partition_vectors(
    vectors: DataFrame, stats: VectorStats, name: str, partition_ids: range
) -> DataFrame:
    """Downcast vectors where possible and add a partition id. The hash includes `vec_id` to spread identical vectors."""
    element_type = "short" if stats.peak < 2**15 else "long"
    partition_id = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(len(partition_ids)))
    return vectors.select(
        "vec_id",
        F.col("vector").cast(f"array<{element_type}>"),
        partition_id.alias(name),
    )


def _explode_partition_ids(partition_ids: range) -> Column:
    return F.explode(
        F.sequence(F.lit(partition_ids[0]).cast("long"), F.lit(partition_ids[-1]))
    )
