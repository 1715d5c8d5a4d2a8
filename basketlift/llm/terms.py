"""TF-IDF vectorisation and labelled example sampling for the k-nearest-neighbour classifiers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.functions.columns import column
from basketlift.functions.frames import require_columns
from basketlift.llm.arrays import (
    from_lists,
    parent_indices,
    tally,
    to_lists,
    to_structs,
)
from basketlift.llm.packed_counts import PACKED_SCHEMA, pack_counts, apply_to_totals
from basketlift.llm.words import (
    TokenizedTexts,
    sanitize_text,
    iter_text_chunks,
    make_text_udf,
)
from basketlift.sources.scratch import materialize_columnar

# Number of partitions used to sum the per-task document frequencies.
FREQUENCY_PARTITIONS = 16


class SparseVectors(NamedTuple):
    """Concatenated sparse vectors: term indices (ascending per vector), weights, and each vector's entry count."""

    terms: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray


class TermSpace(Protocol):
    """Maps terms to indices below `size`. Words are hashed, so none is out of vocabulary."""

    size: int

    def occurrences(self, words: TokenizedTexts) -> np.ndarray:
        """Return each term occurrence encoded as `(text_index << 32) + term_index`."""


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled documents and deduplicate them by text.

    Returns each distinct `text` with its smallest `doc_id` and binary `label`. Sampling is by a hash of the id.
    Labels other than 0 and 1 are ignored. If a document or text has both labels, 1 takes precedence.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    require_columns(labels, ["doc_id", label_col], "the labels")
    valid_labels = labels.select(
        "doc_id", column(label_col).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = (
        valid_labels.join(docs, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return materialize_columnar(
        examples.groupBy("text").agg(
            F.min("doc_id").cast("long").alias("doc_id"), F.max("label").alias("label")
        )
    )


def limit_by_hash(examples: DataFrame, max_examples: int) -> DataFrame:
    """Return the `max_examples` materialised examples with the smallest hashes, without shuffling their text."""
    row_hash = F.xxhash64("doc_id", "text").alias("ticket")
    sampled_hashes = F.broadcast(
        examples.select(row_hash).orderBy("ticket").limit(max_examples)
    )
    return (
        examples.select("*", row_hash)
        .join(sampled_hashes, "ticket", "left_semi")
        .drop("ticket")
    )


@dataclass(frozen=True)
class TfIdfVectorizer:
    """Converts texts to L2-normalised vectors of sqrt(term count) times term weight."""

    space: TermSpace
    weights: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, space: TermSpace) -> TfIdfVectorizer:
        """Compute the inverse document frequency of each term over all documents."""

        def count_document_frequencies(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # The extra last element holds the total document count.
            counts = np.zeros(space.size + 1, np.int64)
            for texts in (
                batch["text"][rows]
                for batch in batches
                for rows in iter_text_chunks(batch["text"])
            ):
                np.add.at(counts, _count(texts, space).terms, 1)
                counts[-1] += len(texts)
            nonzero_indices = np.flatnonzero(counts)
            yield pack_counts(
                nonzero_indices,
                counts[nonzero_indices],
                nonzero_indices % FREQUENCY_PARTITIONS,
            )

        def to_record_batch(
            _: int, terms: np.ndarray, n_docs: np.ndarray
        ) -> pa.RecordBatch:
            return pa.record_batch({"term": terms.astype(np.int32), "n_docs": n_docs})

        partial_counts = docs.select(sanitize_text("text").alias("text")).mapInArrow(
            count_document_frequencies, PACKED_SCHEMA
        )
        totals = apply_to_totals(
            partial_counts,
            FREQUENCY_PARTITIONS,
            to_record_batch,
            "term int, n_docs long",
        ).toArrow()
        counts = np.bincount(
            totals["term"].to_numpy(), totals["n_docs"].to_numpy(), space.size + 1
        )
        return cls(space, 1 + np.log((1 + counts[-1]) / (1 + counts[:-1])))

    def vectors(self, texts: pa.Array) -> SparseVectors:
        """Return the TF-IDF vector of each text. A text with no words yields an empty vector."""
        terms, counts, lengths = _count(texts, self.space)
        weights = np.sqrt(counts) * self.weights[terms]
        rows = parent_indices(lengths)
        return SparseVectors(
            terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows], lengths
        )

    def collect(
        self, examples: DataFrame
    ) -> tuple[np.ndarray, np.ndarray, SparseVectors]:
        """Collect ids, labels and vectors to the driver, sorted by id. Cap `examples` with `limit_by_hash` first."""

        def vectorise(texts: pa.Array) -> pa.Array:
            terms, weights, lengths = self.vectors(texts)
            return to_structs(
                terms=to_lists(terms.astype(np.int32), lengths),
                weights=to_lists(weights, lengths),
            )

        vector = make_text_udf(vectorise, "terms array<int>, weights array<double>")(
            F.col("text")
        )
        vectorised = examples.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            "label",
            vector.alias("vector"),
        )
        table = vectorised.select("doc_id", "text_hash", "label", "vector.*").toArrow()
        table = table.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
        terms, lengths = from_lists(table["terms"])
        vectors = SparseVectors(terms, from_lists(table["weights"])[0], lengths)
        return table["doc_id"].to_numpy(), table["label"].to_numpy(), vectors


def _count(texts: pa.Array, space: TermSpace) -> SparseVectors:
    """Count the occurrences of each term in each text."""
    text_term_keys, counts = tally(space.occurrences(TokenizedTexts.of(texts)))
    return SparseVectors(
        text_term_keys & 0xFFFFFFFF,
        counts,
        np.bincount(text_term_keys >> 32, minlength=len(texts)),
    )
