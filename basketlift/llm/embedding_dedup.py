"""Near-duplicate detection for embeddings by cosine similarity, using random hyperplane LSH."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.errors import InputError
from basketlift.functions.frames import require_columns, union_all
from basketlift.llm.arrays import from_lists, list_offsets, to_lists
from basketlift.llm.bundles import store_and_release
from basketlift.llm.components import (
    SUMMARY_SCHEMA,
    LinkBlock,
    summarise_links,
    with_components,
)
from basketlift.llm.tiles import partition_into_tiles, rebatch_by_tile

BUCKET_KEY = ("dimensions", "table", "code")
TYPICAL_BUCKET_ROWS = 256
PART_ROWS = 2048
# Hash codes are stored as 32-bit ints. This cap only enlarges buckets beyond half a trillion distinct vectors.
MAX_BITS = 31


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    seed: int = 0,
    tables_per_pass: int = 2,
) -> DataFrame:
    """Link vectors with cosine similarity >= `threshold` and keep the smallest `vec_id` per connected component.

    Returns `vec_id`, `n_links` (the number of directly linked rows), `component_id` and `kept` for every input row.

    Two vectors are a candidate pair if they share a bucket in any LSH table. The number of tables is chosen so that
    a pair exactly at the threshold collides with probability `recall`, regardless of corpus size; more similar pairs
    are missed far less often. Candidates are verified in double precision, so there are no false positives.

    Hash codes are computed once per vector. Each table shuffles a copy of the vectors, so tables are searched
    `tables_per_pass` at a time, and each pass frees its disk space before the next starts. Raising
    `tables_per_pass` runs fewer jobs without changing the result.

    Identical vectors, including duplicate rows, are always linked and are deduplicated before comparison. Vectors
    that are null, empty, all zero or contain a null or non-finite element are never linked, nor are vectors of
    different dimensions. Rows with a null id have no links or component and are kept. Other columns are ignored,
    and empty input produces empty output.
    """
    require_columns(embeddings, ["vec_id", "embedding"], "the embeddings")
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise InputError(
            f"threshold and recall must lie strictly between 0 and 1, not {threshold} and {recall}"
        )
    if tables_per_pass < 1:
        raise InputError(f"tables_per_pass must be at least 1, not {tables_per_pass}")
    df = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    if dict(df.dtypes)["embedding"] != "array<float>":
        df = df.withColumn("embedding", F.col("embedding").cast("array<double>"))
    is_valid = F.col("vec_id").isNotNull() & _is_finite_nonzero(F.col("embedding"))
    fingerprint = F.struct(
        *(F.xxhash64(F.lit(salt), "embedding").alias(salt) for salt in ("high", "low"))
    )
    valid = df.filter(is_valid).withColumn("fingerprint", fingerprint)
    n_vectors = valid.select("fingerprint").distinct().count()
    lsh = HyperplaneLSH.reaching(recall, threshold, n_vectors, seed)
    deduped = valid.groupBy("fingerprint", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    hashed = store_and_release(_with_lsh_codes(deduped, lsh))

    table_ids = range(lsh.n_tables)
    vectors = hashed.drop("fingerprint")
    search = partial(
        _search_tables,
        vectors,
        threshold,
        _rows_per_part(df.sparkSession, n_vectors * tables_per_pass),
    )
    passes = (
        table_ids[start : start + tables_per_pass]
        for start in table_ids[::tables_per_pass]
    )
    summaries = union_all(
        store_and_release(search(pass_tables)) for pass_tables in passes
    )

    members = valid.join(hashed, "fingerprint").select("vec_id", "node", "copies")
    singletons = df.filter(~is_valid).select(
        "vec_id", F.col("vec_id").alias("node"), F.lit(1).alias("copies")
    )
    grouped = with_components(members.unionByName(singletons), summaries)
    return grouped.select(
        "vec_id",
        "n_links",
        "component_id",
        F.expr("vec_id <=> component_id").alias("kept"),
    )


@dataclass(frozen=True)
class HyperplaneLSH:
    """Random hyperplane LSH, where each table hashes a vector to the signs of `n_bits` random projections."""

    n_tables: int
    n_bits: int
    seed: int

    @classmethod
    def reaching(
        cls, recall: float, cosine: float, n_vectors: int, seed: int
    ) -> HyperplaneLSH:
        """Choose `n_bits` to keep typical buckets small and `n_tables` to reach `recall` at similarity `cosine`."""
        n_bits = min(
            max(8, math.ceil(math.log2(max(n_vectors, 1) / TYPICAL_BUCKET_ROWS))),
            MAX_BITS,
        )
        collision_prob = (1 - math.acos(cosine) / math.pi) ** n_bits
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)), n_bits, seed
        )

    def codes(self, vectors: np.ndarray, chosen: range | None = None) -> np.ndarray:
        """Return the hash code of each matrix row in each of the `chosen` tables (all tables by default).

        Vectors and hyperplanes are rounded to integers so that their dot products are exact. This makes the codes
        deterministic across tasks, regardless of the linear algebra library's summation order.
        """
        chosen = range(self.n_tables) if chosen is None else chosen
        planes = _random_hyperplanes(
            vectors.shape[1], self.n_tables * self.n_bits, self.seed
        )
        plane_slice = slice(chosen.start * self.n_bits, chosen.stop * self.n_bits)
        sign_bits = (
            np.rint(_rescale_rows(vectors) * 2**20) @ planes[:, plane_slice] >= 0
        )
        return sign_bits.reshape(len(vectors), len(chosen), self.n_bits) @ (
            1 << np.arange(self.n_bits)
        )

    def codes_of_column(self, embeddings: pa.Array) -> pa.Array:
        """Return hash codes for variable-length vectors, projecting them in blocks to bound memory use."""
        values, lengths = from_lists(embeddings)
        codes = np.empty((len(lengths), self.n_tables), np.int32)
        for length in np.unique(lengths):
            vectors = values[np.repeat(lengths == length, lengths)].reshape(-1, length)
            blocks = (
                vectors[start : start + PART_ROWS]
                for start in range(0, len(vectors), PART_ROWS)
            )
            codes[lengths == length] = np.vstack(
                [self.codes(block) for block in blocks]
            )
        return to_lists(codes.ravel(), np.full(len(lengths), self.n_tables))


def _with_lsh_codes(vectors: DataFrame, lsh: HyperplaneLSH) -> DataFrame:
    """Add a `dimensions` column and a `codes` column with one hash code per LSH table."""

    def compute_codes(embeddings: pa.Array) -> pa.Array:
        return lsh.codes_of_column(embeddings)

    new_columns = {
        "dimensions": F.size("embedding"),
        "codes": F.arrow_udf(compute_codes, "array<int>")("embedding"),
    }
    return vectors.withColumns(new_columns)


def _rows_per_part(spark: SparkSession, n_entries: int) -> int:
    """Return the part size for splitting large buckets: a pass's rows per partition, clamped to fit task memory."""
    rows_per_partition = n_entries // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return min(max(rows_per_partition, TYPICAL_BUCKET_ROWS), PART_ROWS)


def _search_tables(
    vectors: DataFrame, threshold: float, part_rows: int, chosen: range
) -> DataFrame:
    """Return link summaries for the vector pairs whose first collision is in one of the `chosen` tables."""

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return summarise_links(
            _links_in_tile(tiles.slice(start, size), threshold)
            for tiles, sizes in rebatch_by_tile(batches, BUCKET_KEY)
            for start, size in zip(list_offsets(sizes), sizes)
            if size > 1
        )

    exploded = vectors.withColumn("table", F.explode(F.lit(list(chosen))))
    code_columns = {
        "code": F.get("codes", "table"),
        "earlier_codes": F.slice("codes", 1, "table"),
    }
    entries = exploded.withColumns(code_columns).drop("codes")
    return partition_into_tiles(entries, BUCKET_KEY, ["node"], part_rows).mapInArrow(
        verify_candidates, SUMMARY_SCHEMA
    )


def _links_in_tile(tile: pa.RecordBatch, threshold: float) -> LinkBlock:
    """Find a tile's similar pairs, skipping any that collided in an earlier table so each is reported exactly once."""
    vectors = from_lists(tile["embedding"])[0].reshape(len(tile), -1)
    nodes, copies, parts = (
        tile[name].to_numpy() for name in ("node", "copies", "part")
    )
    table, low_part, high_part = (
        tile[name][0].as_py() for name in ("table", "low_part", "high_part")
    )
    left = np.flatnonzero(parts == low_part)
    right = np.flatnonzero(parts == high_part)

    is_new = (
        nodes[left, None] < nodes[right]
        if low_part == high_part
        else np.ones((len(left), len(right)), bool)
    )
    earlier_codes = from_lists(tile["earlier_codes"])[0].reshape(len(tile), table)
    for table_codes in earlier_codes.T.astype(
        np.min_scalar_type(earlier_codes.max(initial=0))
    ):
        is_new &= table_codes[left, None] != table_codes[right]
    row_mask = is_new.any(axis=1)
    column_mask = is_new.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    is_new = is_new[row_mask][:, column_mask]

    scaled = _rescale_rows(vectors)
    unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    is_linked = is_new & (unit_vectors[left] @ unit_vectors[right].T >= threshold)
    return LinkBlock(is_linked, nodes[left], copies[left], nodes[right], copies[right])


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, so that its largest absolute value lies in [0.5, 1)."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


@lru_cache(maxsize=8)
def _random_hyperplanes(dimensions: int, count: int, seed: int) -> np.ndarray:
    return np.rint(
        np.random.default_rng([seed, dimensions]).standard_normal((dimensions, count))
        * 2**10
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, so the upper bound excludes both.
    max_abs = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    return F.coalesce(
        (max_abs > 0) & (max_abs < math.inf) & ~F.exists(vector, F.isnull), F.lit(False)
    )
