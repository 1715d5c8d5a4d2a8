"""Document quality scoring with k-nearest neighbours in a latent semantic analysis (LSA) space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.llm.arrays import parent_indices
from basketlift.llm.latent import top_singular_vectors, multiply
from basketlift.llm.terms import (
    TfIdfVectorizer,
    SparseVectors,
    limit_by_hash,
    sample_labelled_examples,
)
from basketlift.llm.words import (
    TokenizedTexts,
    hash_low_cardinality_strings,
    hash_strings,
    make_text_udf,
)

BLOCK_ROWS = 64
# Examples whose cosine similarity is within this tolerance of the k-th neighbour's count as ties and also vote.
TIE_TOLERANCE = 1e-9
# Smoothing weight of the prior (the mean label), which determines the score when no example is similar.
UNCERTAINTY_MARGIN = 0.01
# Number of hash buckets for word features and for word-shape features.
WORD_TERMS, SHAPE_TERMS = 1 << 16, 1 << 10
# Upweight a text's few shape features so that its hundreds of word features do not dominate them.
SHAPE_WEIGHT = 4


class WordShapeAnalyzer:
    """Extracts hashed features per word: lowercase form, shape (case and trailing punctuation) and immediate repeat."""

    size = WORD_TERMS + SHAPE_TERMS + 1

    def occurrences(self, words: TokenizedTexts) -> np.ndarray:
        vocabulary = words.vocabulary
        rows = parent_indices(words.lengths) << 32
        last_chars = pc.utf8_slice_codeunits(vocabulary, -1)
        shapes = hash_low_cardinality_strings(
            pc.if_else(pc.utf8_is_alnum(last_chars), "", last_chars)
        )
        for case_predicate in (pc.utf8_is_upper, pc.utf8_is_lower, pc.utf8_is_title):
            shapes = 2 * shapes + case_predicate(vocabulary).to_numpy(
                zero_copy_only=False
            )
        term_lookups = (
            hash_strings(pc.utf8_lower(vocabulary)) % WORD_TERMS,
            WORD_TERMS + shapes % SHAPE_TERMS,
        )
        repeats = (
            rows[1:][(words.codes[1:] == words.codes[:-1]) & (rows[1:] == rows[:-1])]
            | self.size - 1
        )
        return np.concatenate(
            [
                *(rows | terms.astype(np.int64)[words.codes] for terms in term_lookups),
                repeats,
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding a truncated SVD projection of TF-IDF vectors and the examples' unit-length embeddings."""

    tf_idf: TfIdfVectorizer
    directions: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        neighbours: int = 9,
        dimensions: int = 32,
        max_examples: int = 12_000,
    ) -> QualityModel:
        """Fit the model on at most `max_examples` documents that have a label of 0 or 1 in `labels`.

        All words are used, and document frequencies are computed over all of `docs`. The latent space is spanned by
        the top singular vectors of the examples' TF-IDF matrix. The broadcast model stores `dimensions` values per
        example and per hashed term, regardless of vocabulary size.
        """
        examples = limit_by_hash(
            sample_labelled_examples(docs, labels, label, max_examples), max_examples
        )
        tf_idf = TfIdfVectorizer.fit(docs, WordShapeAnalyzer())
        tf_idf.weights[WORD_TERMS:] *= SHAPE_WEIGHT
        _, example_labels, vectors = tf_idf.collect(examples)
        components = top_singular_vectors(vectors, tf_idf.space.size, dimensions)
        return cls(
            tf_idf,
            components,
            _project(vectors, components),
            example_labels,
            neighbours,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column: the similarity-weighted fraction of positive labels among the nearest examples.

        The score depends only on the text, which is never truncated, so duplicate rows get the same score. All
        examples tied with the k-th neighbour vote. Null or empty texts, and texts similar to no example, get the
        smoothed mean label, which is 0.5 if there are no examples. An existing `score` column is replaced and other
        columns pass through. Empty input returns an empty DataFrame.
        """
        bc_model = docs.sparkSession.sparkContext.broadcast(self)
        return docs.withColumn(
            "score",
            make_text_udf(lambda texts: bc_model.value.votes(texts), "double")(
                F.col("text")
            ),
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return each text's L2-normalised latent embedding, or a zero vector if the text has no words."""
        return _project(self.tf_idf.vectors(texts), self.directions)

    def votes(self, texts: pa.Array) -> pa.Array:
        """Score texts by a weighted k-NN vote, computing cosine similarities to all examples block by block."""
        prior = (self.labels.sum() + 1) / (len(self.labels) + 2)
        scores = np.full(len(texts), prior)
        embeddings = self.embed(texts)
        k = min(self.neighbours, len(self.labels))
        nonzero_rows = np.flatnonzero(embeddings.any(axis=1))
        for start in range(0, len(nonzero_rows), BLOCK_ROWS):
            block = nonzero_rows[start : start + BLOCK_ROWS]
            similarities = embeddings[block] @ self.examples.T
            cutoffs = np.partition(similarities, -k, axis=1)[:, [-k]] - TIE_TOLERANCE
            rows, neighbour_ids = np.divmod(
                np.flatnonzero(similarities >= cutoffs), len(self.labels)
            )
            weights = np.maximum(similarities[rows, neighbour_ids], 0) ** 8
            positive_weight = (
                np.bincount(rows, weights * self.labels[neighbour_ids])
                + UNCERTAINTY_MARGIN * prior
            )
            scores[block] = positive_weight / (
                np.bincount(rows, weights) + UNCERTAINTY_MARGIN
            )
        return pa.array(scores.round(9))


def _project(vectors: SparseVectors, components: np.ndarray) -> np.ndarray:
    projected = multiply(vectors, components)
    norms = np.linalg.norm(projected, axis=1, keepdims=True)
    return np.divide(projected, norms, out=np.zeros_like(projected), where=norms > 1e-6)
