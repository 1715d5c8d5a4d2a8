"""Exchange clustering: move words between classes to increase the likelihood of a class bigram model.

Bigram counts are sharded by word. In each round, every task evaluates a subset of its shard's words, starting from
the same class totals, as in Uszkoreit and Brants, "Distributed word clustering for large scale class-based language
modeling in machine translation" (2008).

Word ids are assigned by descending frequency. The classes of a bounded number of common words are sent to every
task. The classes of the remaining rare words stay in a DataFrame and are joined to the shards that need them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.llm.arrays import parent_indices, mix64
from basketlift.llm.bundles import store_and_release
from basketlift.llm.packed_counts import (
    PACKED_SCHEMA,
    sum_by_key,
    from_bytes,
    pack_counts,
    encode_unsigned,
    apply_to_totals,
)

# The shard count scales with the data, so the average shard holds at most about a million bigrams per side.
MIN_SHARDS, BIGRAMS_PER_SHARD = 24, 1 << 20
# Each round evaluates 1 / ROUNDS_PER_SWEEP of the words. Moving all of them on the same totals would overshoot.
ROUNDS_PER_SWEEP = 2

# Each shard stores adjacency lists for both sides of its words: list lengths, neighbour indices and bigram counts.
NEIGHBOUR_COLUMNS = {
    side: [f"{side}_{part}" for part in ("lengths", "neighbours", "counts")]
    for side in ("after", "before")
}
PACKED_COLUMNS = [
    "words",
    "places",
    "doubled",
    *NEIGHBOUR_COLUMNS["after"],
    *NEIGHBOUR_COLUMNS["before"],
]


class ClassAssignment(NamedTuple):
    """Word classes: an array indexed by id for common words, and a (`word`, `class`) DataFrame for any rare words."""

    common: np.ndarray
    others: DataFrame | None


@dataclass(frozen=True)
class Sharding:
    """Sharding scheme for bigrams of word ids below `n_words`. Every task gets the first `n_common` words' classes."""

    n_words: int
    n_common: int
    n_shards: int

    @classmethod
    def of(cls, n_words: int, n_common: int, max_bigrams: int) -> Sharding:
        return cls(
            n_words,
            n_common,
            max(MIN_SHARDS, math.ceil(max_bigrams / BIGRAMS_PER_SHARD)),
        )

    def pair_keys(self, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        return firsts * self.n_words + seconds

    def packed(self, pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """Pack counts of sorted `pair_keys` for `cluster`, partitioned by pair to avoid skew from frequent words."""
        return pack_counts(
            pairs, counts, mix64(pairs.view(np.uint64)) % np.uint64(self.n_shards)
        )

    def shards(self, packed_counts: DataFrame) -> DataFrame:
        """Sum the counts, then shuffle each distinct bigram to both of its words' shards. Returns one row per shard."""
        by_word = apply_to_totals(
            packed_counts, self.n_shards, self._both_sides, PACKED_SCHEMA
        )
        schema = ", ".join(
            [
                "shard int, others array<long>",
                *(f"{name} binary" for name in PACKED_COLUMNS),
            ]
        )
        return store_and_release(
            apply_to_totals(by_word, self.n_shards, self._shard_row, schema)
        )

    def _both_sides(
        self, _: int, pairs: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        firsts, seconds = np.divmod(pairs, self.n_words)
        reversed_keys, reversed_counts = sum_by_key(
            self.pair_keys(self.n_words + seconds, firsts), counts
        )
        keys = np.append(pairs, reversed_keys)
        return pack_counts(
            keys,
            np.append(counts, reversed_counts),
            keys // self.n_words % self.n_words % self.n_shards,
        )

    def _shard_row(
        self, shard: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build a shard's row. Local indices cover the common words, followed by the shard's rare words (`others`)."""
        row_keys, neighbours = np.divmod(keys, self.n_words)
        sides, words = np.divmod(row_keys, self.n_words)
        shard_words = np.unique(words)
        is_self_bigram = words == neighbours
        word_idx = np.searchsorted(shard_words, words)
        rare_words = np.union1d(
            shard_words[shard_words >= self.n_common],
            neighbours[neighbours >= self.n_common],
        )

        def to_local_indices(word_ids: np.ndarray) -> np.ndarray:
            return np.where(
                word_ids < self.n_common,
                word_ids,
                self.n_common + np.searchsorted(rare_words, word_ids),
            )

        self_counts = np.zeros(len(shard_words), np.int64)
        self_counts[word_idx[is_self_bigram]] = counts[is_self_bigram]
        arrays = [shard_words, to_local_indices(shard_words), self_counts]
        for side in range(len(NEIGHBOUR_COLUMNS)):
            mask = (sides == side) & ~is_self_bigram
            arrays += [
                np.bincount(word_idx[mask], minlength=len(shard_words)),
                to_local_indices(neighbours[mask]),
                counts[mask],
            ]
        columns = {
            name: [encode_unsigned(values)]
            for name, values in zip(PACKED_COLUMNS, arrays)
        }
        return pa.record_batch(
            {"shard": pa.array([shard], pa.int32()), "others": [rare_words], **columns}
        )


def cluster(
    packed_counts: DataFrame, sharding: Sharding, n_classes: int, sweeps: int
) -> tuple[ClassAssignment, np.ndarray]:
    """Return the word class assignment and class bigram counts, given partial counts packed by `sharding`.

    Word 0 is the text boundary token and is the only member of class 0. The assignment with the highest likelihood
    across all rounds is returned; ties go to the earliest.
    """
    shards = sharding.shards(packed_counts)
    assignment = _assign_round_robin(packed_counts.sparkSession, sharding, n_classes)
    labelled_shards = _with_classes(shards, assignment)
    best, idle_rounds = (
        assignment,
        totals := _count_class_bigrams(labelled_shards, assignment.common, n_classes),
    ), 0
    for round_idx in range(sweeps * ROUNDS_PER_SWEEP):
        moves = store_and_release(
            _find_best_moves(
                labelled_shards, sharding.n_shards, assignment.common, totals, round_idx
            )
        )
        idle_rounds = idle_rounds + 1 if moves.isEmpty() else 0
        if idle_rounds == ROUNDS_PER_SWEEP:
            break
        assignment = _apply_moves(assignment, moves)
        labelled_shards = _with_classes(shards, assignment)
        totals = _count_class_bigrams(labelled_shards, assignment.common, n_classes)
        best = max(
            best,
            (assignment, totals),
            key=lambda candidate: log_likelihood(candidate[1]),
        )
    return best


def log_likelihood(totals: np.ndarray) -> float:
    """Return the corpus log likelihood from class bigram counts, up to a constant independent of the assignment."""
    return (
        _x_log_x(totals).sum()
        - _x_log_x(totals.sum(axis=0)).sum()
        - _x_log_x(totals.sum(axis=1)).sum()
    )


def move_to_best_class(
    totals: np.ndarray,
    current_class: int,
    after: np.ndarray,
    before: np.ndarray,
    self_count: float,
) -> int:
    """Move a word to the class with the largest likelihood gain and return that class, updating `totals` in place.

    `after` and `before` count the word's neighbours by class, excluding the word itself; `self_count` is the number
    of times it follows itself. Ties go to the lowest class id.
    """

    def update_totals(class_id: int, sign: int) -> None:
        totals[class_id] += sign * after
        totals[:, class_id] += sign * before
        totals[class_id, class_id] += sign * self_count

    def x_log_x_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
        return _x_log_x(counts + increment) - _x_log_x(counts)

    update_totals(current_class, -1)
    diag = totals.diagonal()
    gains = x_log_x_delta(totals, after).sum(axis=1) + x_log_x_delta(
        totals.T, before
    ).sum(axis=1)
    gains += (
        x_log_x_delta(diag, after + before + self_count)
        - x_log_x_delta(diag, after)
        - x_log_x_delta(diag, before)
    )
    # A class's marginal count includes its bigrams with this word, which were just subtracted from the totals.
    gains -= x_log_x_delta(totals.sum(axis=1) + before, after.sum() + self_count)
    gains -= x_log_x_delta(totals.sum(axis=0) + after, before.sum() + self_count)
    best_class = 1 + int(np.argmax(gains[1:]))
    update_totals(best_class, 1)
    return best_class


def _assign_round_robin(
    spark: SparkSession, sharding: Sharding, n_classes: int
) -> ClassAssignment:
    common_classes = np.append(
        0, 1 + np.arange(sharding.n_common - 1) % (n_classes - 1)
    ).astype(np.min_scalar_type(n_classes))
    rare_words = spark.range(sharding.n_common, sharding.n_words)
    rare_words = rare_words.selectExpr(
        "id AS word", f"1 + (id - 1) % {n_classes - 1} AS class"
    )
    return ClassAssignment(
        common_classes, rare_words if sharding.n_words > sharding.n_common else None
    )


def _apply_moves(assignment: ClassAssignment, moves: DataFrame) -> ClassAssignment:
    common_classes = assignment.common.copy()
    rare_words = assignment.others
    words, new_classes = (
        moves.filter(F.col("word") < len(common_classes)).toArrow().columns
    )
    common_classes[words.to_numpy()] = new_classes.to_numpy()
    if rare_words is not None:
        joined = rare_words.join(moves, "word", "left")
        rare_words = store_and_release(
            joined.select("word", F.coalesce("best", "class").alias("class"))
        )
    return ClassAssignment(common_classes, rare_words)


def _with_classes(shards: DataFrame, assignment: ClassAssignment) -> DataFrame:
    """Replace the rare word ids in each shard's `others` column with their classes."""
    if assignment.others is None:
        return shards
    rare_words = shards.select("shard", F.explode("others").alias("word")).join(
        assignment.others, "word"
    )
    classes = F.sort_array(F.collect_list(F.struct("word", "class")))["class"].alias(
        "others"
    )
    return shards.drop("others").join(
        store_and_release(rare_words.groupBy("shard").agg(classes)), "shard", "left"
    )


class _Shard:
    """A decoded shard row under a given class assignment."""

    def __init__(
        self, row: dict[str, pa.Scalar], common_classes: np.ndarray, n_classes: int
    ) -> None:
        self._cells, self._n_classes = row, n_classes
        self._known = np.append(
            common_classes, np.array(row["others"].values or [], common_classes.dtype)
        )
        self.words = from_bytes(row["words"])
        self.doubled = from_bytes(row["doubled"])
        self.classes = self._known[from_bytes(row["places"])].astype(np.int64)

    @classmethod
    def each(
        cls,
        batches: Iterable[pa.RecordBatch],
        common_classes: np.ndarray,
        n_classes: int,
    ) -> Iterator[_Shard]:
        for batch in batches:
            yield from (
                cls(dict(zip(batch.schema.names, row)), common_classes, n_classes)
                for row in zip(*batch.columns)
            )

    def neighbours_by_class(self, side: str) -> np.ndarray:
        """Return a word-by-class matrix of neighbour counts on the given side, excluding self-bigrams."""
        lengths, neighbours, counts = (
            from_bytes(self._cells[name]) for name in NEIGHBOUR_COLUMNS[side]
        )
        flat_indices = (
            parent_indices(lengths) * self._n_classes + self._known[neighbours]
        )
        return np.bincount(
            flat_indices, counts, len(lengths) * self._n_classes
        ).reshape(len(lengths), -1)


def _count_class_bigrams(
    shards: DataFrame, common_classes: np.ndarray, n_classes: int
) -> np.ndarray:
    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_classes, n_classes))
        for shard in _Shard.each(batches, common_classes, n_classes):
            np.add.at(totals, shard.classes, shard.neighbours_by_class("after"))
            np.add.at(totals, (shard.classes, shard.classes), shard.doubled)
        yield pa.record_batch({"cell": np.arange(totals.size), "count": totals.ravel()})

    partial_counts = shards.drop(*NEIGHBOUR_COLUMNS["before"]).mapInArrow(
        aggregate_partition, "cell long, count double"
    )
    cells, counts = partial_counts.groupBy("cell").agg(F.sum("count")).toArrow().columns
    return (
        np.bincount(cells.to_numpy(), counts.to_numpy(), n_classes**2)
        .astype(float)
        .reshape(n_classes, n_classes)
    )


def _find_best_moves(
    shards: DataFrame,
    n_shards: int,
    common_classes: np.ndarray,
    totals: np.ndarray,
    round_idx: int,
) -> DataFrame:
    """Return each `word` evaluated in this round whose `best` class differs from its current class."""

    def evaluate_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _Shard.each(batches, common_classes, len(totals)):
            in_round = (shard.words > 0) & (
                (shard.words // n_shards - round_idx) % ROUNDS_PER_SWEEP == 0
            )
            word_stats = [
                shard.classes,
                *map(shard.neighbours_by_class, NEIGHBOUR_COLUMNS),
                shard.doubled,
            ]
            local_totals, candidates = totals.copy(), zip(
                *(values[in_round] for values in word_stats)
            )
            best = np.array(
                [move_to_best_class(local_totals, *stats) for stats in candidates],
                np.int64,
            )
            yield pa.record_batch({"word": shard.words[in_round], "best": best}).filter(
                best != shard.classes[in_round]
            )

    return shards.mapInArrow(evaluate_words, "word long, best long")


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
