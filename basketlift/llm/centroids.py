"""Clustering embeddings around centroids, in whole numbers, so that every run on any cluster gives the same result.

Each vector's distances to a few pivots are stored once. In every round they bound its distance to each centroid,
and only centroids that the bounds cannot rule out are compared with the vector itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.errors import InputError
from basketlift.functions.frames import create_literal_table
from basketlift.llm.arrays import from_lists, to_lists
from basketlift.llm.integer_vectors import VectorStats, quantise, require_64_bits
from basketlift.llm.simplex import Simplex, distance_bounds, squared_distances
from basketlift.sources.scratch import materialize_columnar

# The centroids are broadcast, and this many components of them take 64 MB.
MAX_COMPONENTS = 1 << 23
# A task holds the bounds of this many pairs of a vector and a centroid at a time.
BOUNDS_PER_BLOCK = 1 << 20


class NearestCentroids(NamedTuple):
    """Each vector's nearest centroid and its squared distance, and how many exact comparisons it took to tell."""

    clusters: np.ndarray
    distances: np.ndarray
    n_compared: int


@dataclass(frozen=True)
class Centroids:
    """Integer centroids, numbered by row, with their apexes over a simplex of pivots."""

    points: np.ndarray
    apexes: np.ndarray
    simplex: Simplex

    @classmethod
    def over(cls, simplex: Simplex, points: np.ndarray) -> Centroids:
        return cls(points, simplex.apexes(simplex.distances(points)), simplex)

    def nearest(
        self, vectors: np.ndarray, pivot_distances: np.ndarray
    ) -> NearestCentroids:
        """Assign vectors; of equally near centroids, the one with the smaller number wins.

        The centroid with the smallest upper bound is compared first. Any other is compared only if its lower bound
        does not exceed the best distance so far, which is at most that upper bound.
        """
        lower, upper = distance_bounds(
            self.apexes, self.simplex.apexes(pivot_distances)
        )
        clusters = upper.argmin(axis=0)
        distances = squared_distances(vectors, self.points[clusters])
        n_compared = len(vectors)
        contenders = lower <= upper.min(axis=0)
        contenders[clusters, np.arange(len(vectors))] = False
        for number in np.flatnonzero(contenders.any(axis=1)):
            rows = np.flatnonzero(contenders[number] & (lower[number] <= distances))
            exact = squared_distances(vectors[rows], self.points[number])
            wins = (exact < distances[rows]) | (
                (exact == distances[rows]) & (number < clusters[rows])
            )
            clusters[rows[wins]], distances[rows[wins]] = number, exact[wins]
            n_compared += len(rows)
        return NearestCentroids(clusters, distances, n_compared)


class ClusteringResult(NamedTuple):
    """The outcome of `cluster_embeddings`.

    Attributes:
        members: Per clustered row, its `vec_id`, its `cluster` and its squared `distance` to that centroid.
        clusters: Per `cluster`, its `centroid`, its `size` and its `inertia`, the sum of its members' distances.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_embeddings(
    embeddings: DataFrame,
    dimensions: int,
    n_clusters: int = 16,
    rounds: int = 3,
    scale: float = 64,
    seed: int = 1,
    n_pivots: int = 48,
) -> ClusteringResult:
    """Lloyd's k-means on the vectors floor(scale * x) of all embeddings with `dimensions` finite components.

    The centroids start as the vectors with the smallest SHA-256 of `<seed>:<vec_id>`. Each round assigns every vector
    to its nearest centroid, the smaller number on a tie, and moves each centroid to the floor of its vectors' mean;
    one without vectors stays. A last assignment follows. `n_pivots` changes the work, never the result.

    No vector is shuffled: tasks send only their sums per centroid, however large a cluster is.

    An embedding that is null, of another length, or has a null or non-finite component is left out. Repeated rows
    all count and are all returned. A row without an id is clustered too, and is the last choice for a start. With
    fewer vectors than `n_clusters` there are as many clusters as vectors, so none for an empty table. Other columns
    are ignored. Components so large that a distance could overflow 64 bits raise `InputError`.
    """
    if min(dimensions, n_clusters, n_pivots) < 1 or rounds < 0:
        raise InputError(
            "need at least one dimension, cluster and pivot, and no negative number of rounds"
        )
    if max(n_clusters, n_pivots) * dimensions > MAX_COMPONENTS:
        raise InputError(
            f"the centroids and the pivots may each have {MAX_COMPONENTS} components in all"
        )
    vectors = quantise(embeddings, scale).filter(F.size("vector") == dimensions)
    drawn = _sample_vectors(vectors, max(n_clusters, n_pivots), seed).reshape(
        -1, dimensions
    )
    _require_no_overflow(VectorStats.of(vectors))
    simplex = Simplex.spanning(drawn[: n_pivots - 1])
    stored = materialize_columnar(_with_pivot_distances(vectors, simplex))

    centroids = Centroids.over(simplex, drawn[:n_clusters])
    for _ in range(rounds):
        moved = _update_centroids(stored, centroids)
        if np.array_equal(moved, centroids.points):
            break
        centroids = Centroids.over(simplex, moved)

    members = materialize_columnar(_assign_clusters(stored, centroids))
    totals = members.groupBy("cluster").agg(
        F.count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    points = create_literal_table(
        stored.sparkSession,
        enumerate(centroids.points.tolist()),
        "cluster int, centroid array<long>",
    )
    return ClusteringResult(members, points.join(totals, "cluster", "left").fillna(0))


def _require_no_overflow(extent: VectorStats) -> None:
    # A centroid is a mean of vectors, so it lies no further out than they do.
    require_64_bits((2 * extent.radius) ** 2, "a squared distance")


def _sample_vectors(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The components of the `count` vectors whose ids have the smallest hashes, in that order."""
    ticket = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = (
        vectors.select(ticket.alias("ticket"), "vector")
        .orderBy(F.asc_nulls_last("ticket"), "vector")
        .limit(count)
    )
    return from_lists(first.toArrow()["vector"])[0]


def _with_pivot_distances(vectors: DataFrame, simplex: Simplex) -> DataFrame:
    def measure(lists: pa.Array) -> pa.Array:
        return to_lists(
            simplex.distances(_to_matrix(lists)).ravel(),
            np.full(len(lists), len(simplex.pivots)),
        )

    return vectors.withColumn(
        "pivot_distances", F.arrow_udf(measure, "array<long>")("vector")
    )


def _assign_blocks(
    batches: Iterable[pa.RecordBatch], centroids: Centroids
) -> Iterator[tuple[pa.RecordBatch, NearestCentroids]]:
    for batch in filter(len, batches):
        block_rows = max(1, BOUNDS_PER_BLOCK // len(centroids.points))
        for block in (
            batch.slice(start, block_rows) for start in range(0, len(batch), block_rows)
        ):
            yield block, centroids.nearest(
                _to_matrix(block["vector"]), _to_matrix(block["pivot_distances"])
            )


def _update_centroids(stored: DataFrame, centroids: Centroids) -> np.ndarray:
    """The centroids after one round."""
    shared = stored.sparkSession.sparkContext.broadcast(centroids)
    # The last column counts a cluster's vectors.
    shape = len(centroids.points), centroids.points.shape[1] + 1

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for block, nearest in _assign_blocks(batches, shared.value):
            np.add.at(
                sums,
                nearest.clusters,
                np.insert(_to_matrix(block["vector"]), shape[1] - 1, 1, axis=1),
            )
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "sum": sums.ravel()[cells]})

    partial = stored.drop("vec_id").mapInArrow(add_up, "cell long, sum long")
    cells, totals = partial.groupBy("cell").agg(F.sum("sum")).toArrow().columns
    shared.unpersist()
    sums = np.zeros(shape, np.int64)
    sums.flat[cells.to_numpy()] = totals.to_numpy()
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids.points)


def _assign_clusters(stored: DataFrame, centroids: Centroids) -> DataFrame:
    shared = stored.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, nearest in _assign_blocks(batches, shared.value):
            found = {
                "cluster": nearest.clusters.astype(np.int32),
                "distance": nearest.distances,
            }
            yield pa.record_batch({"vec_id": block["vec_id"], **found})

    return stored.mapInArrow(assign, "vec_id long, cluster int, distance long")


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return from_lists(lists)[0].reshape(len(lists), -1)
