"""k-nearest-neighbour toxicity scoring, returning the nearest labelled examples as evidence."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlift.llm.arrays import (
    find_sorted,
    list_offsets,
    parent_indices,
    to_lists,
    to_structs,
)
from basketlift.llm.block_max import BlockMaxIndex
from basketlift.llm.bundles import KeyIncidence
from basketlift.llm.terms import (
    TfIdfVectorizer,
    limit_by_hash,
    sample_labelled_examples,
)
from basketlift.llm.words import (
    TokenizedTexts,
    hash_strings,
    iter_text_chunks,
    make_text_udf,
)
from basketlift.sources.scratch import materialize_columnar

EVIDENCE_SCHEMA = "array<struct<doc_id long, label int, cosine double>>"
PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…–—"
STEM_LENGTHS = (3, 5, 7)
# A term is discriminative if at least this share of the examples containing it is toxic and its G statistic
# reaches this threshold (p < 1e-5).
MIN_TOXIC_SHARE, MIN_G = 0.5, 20.0
# Weight multiplier for discriminative terms, large enough to dominate even in a text of a million words.
SELECTED_TERM_BOOST = 1000
# Every word, discriminative or not, is hashed into one of this many buckets.
NUM_WORD_BUCKETS = 1 << 18
# The hash bit that distinguishes a repeated-stem term from the stem itself.
REPEAT_HASH_OFFSET = 1
# Smoothing: the weight of a non-toxic pseudo-neighbour, which keeps a few distant neighbours from deciding a vote.
DOUBT = 0.1


class TermOccurrences(NamedTuple):
    """Occurrences of one term type, each stored as a row index and an index into `hashes`.

    With `only_repeats`, a term's first occurrence in a row is not counted.
    """

    rows: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray
    only_repeats: bool = False

    def among(self, term_mask: np.ndarray) -> TermOccurrences:
        """Filter to the terms selected by a boolean mask over `hashes`."""
        indices = np.flatnonzero(term_mask.take(self.codes))
        return self._replace(rows=self.rows[indices], codes=self.codes[indices])

    def counted(self) -> TermOccurrences:
        """Drop first occurrences if `only_repeats` is set. This requires a sort, so filter the terms first."""
        if not self.only_repeats:
            return self
        packed_keys = np.sort(self.rows << 32 | self.codes)
        repeats = packed_keys[1:][packed_keys[1:] == packed_keys[:-1]]
        return TermOccurrences(repeats >> 32, repeats & 0xFFFFFFFF, self.hashes)


@dataclass(frozen=True)
class DiscriminativeTermSpace:
    """A feature space of hashed word buckets followed by the discriminative words, stems and repeated stems.

    `telling` holds the hashes of the discriminative terms in ascending order.
    """

    telling: np.ndarray

    @property
    def size(self) -> int:
        return NUM_WORD_BUCKETS + len(self.telling)

    def occurrences(self, words: TokenizedTexts) -> np.ndarray:
        term_groups = extract_words_and_stems(words)
        packed_keys = [
            term_groups[0].rows << 32
            | ((term_groups[0].hashes >> 1) % NUM_WORD_BUCKETS).astype(np.int64)[
                words.codes
            ]
        ]
        for group in term_groups:
            positions = find_sorted(self.telling, group.hashes)
            matched = group.among(positions >= 0).counted()
            packed_keys.append(
                matched.rows << 32 | NUM_WORD_BUCKETS + positions[matched.codes]
            )
        return np.concatenate(packed_keys)

    def has_telling_term(self, texts: pa.Array) -> pa.Array:
        rows, terms = np.divmod(self.occurrences(TokenizedTexts.of(texts)), 1 << 32)
        return pa.array(
            np.bincount(rows[terms >= NUM_WORD_BUCKETS], minlength=len(texts)) > 0
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of labelled examples, with Platt scaling to calibrate neighbour votes into probabilities."""

    tf_idf: TfIdfVectorizer
    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: tuple[float, float] = (0.0, 0.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        neighbours: int = 15,
        max_examples: int = 50_000,
        max_indexed: tuple[int, int] = (2048, 256),
    ) -> ToxicityModel:
        """Fit on at most `max_examples` of the documents labelled 0 or 1 in `labels`.

        Each TF-IDF vector covers all words of its text, with document frequencies from all of `docs`. Toxicity
        depends on only a few words, so plain TF-IDF would find neighbours that merely share a topic. Every word and
        stem associated with the toxic examples is therefore added as an extra term, weighted by
        `SELECTED_TERM_BOOST`. If non-toxic texts also use such a stem, but rarely twice, the repeated stem becomes
        a boosted term too, so that a single mention matches non-toxic neighbours.

        The index is broadcast. `max_indexed` caps the number of indexed examples with and without a discriminative
        term. They are sampled regardless of label and keep all their terms. Calibration is fitted on the
        leave-one-out votes of all examples against the index. With no examples, every score is 0.5.
        """
        examples = sample_labelled_examples(docs, labels, label, max_examples)
        term_space = DiscriminativeTermSpace(
            np.sort(
                _select_discriminative_terms(examples)
                .toArrow()["term"]
                .to_numpy()
                .view(np.uint64)
            )
        )
        tf_idf = TfIdfVectorizer.fit(docs, term_space)
        tf_idf.weights[NUM_WORD_BUCKETS:] *= SELECTED_TERM_BOOST
        ids, example_labels, vectors = tf_idf.collect(
            _sample_index_examples(examples, term_space, max_indexed)
        )
        model = cls(
            tf_idf,
            BlockMaxIndex.of(vectors, term_space.size),
            ids,
            example_labels,
            neighbours,
        )

        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            replace(model, neighbours=neighbours + 1)
        )
        evidence_df = examples.withColumn(
            "evidence", _find_nearest_examples(broadcast_model)
        )
        leave_one_out = F.slice(
            F.filter("evidence", lambda example: example["doc_id"] != F.col("doc_id")),
            1,
            neighbours,
        )
        votes = (
            evidence_df.groupBy(F.round(_vote(leave_one_out), 3).alias("vote"), "label")
            .count()
            .toArrow()
        )
        broadcast_model.destroy()
        votes = votes.sort_by([("vote", "ascending"), ("label", "ascending")])
        return replace(
            model,
            calibration=fit_platt_scaling(
                *(values.to_numpy() for values in votes.columns)
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the text is toxic, and `evidence`, the nearest examples.

        The result depends only on the text, which is never truncated, so duplicate rows get the same score. A text
        that is null, empty or shares no term with any example has no evidence and no toxic votes. Similarity ties
        go to the smaller id. Other columns pass through unless they share a name with an output column. Empty input
        gives empty output.
        """
        evidence = _find_nearest_examples(
            docs.sparkSession.sparkContext.broadcast(self)
        )
        intercept, slope = self.calibration
        probability = 1 / (1 + F.exp(-intercept - slope * _vote(F.col("evidence"))))
        return docs.withColumn("evidence", evidence).withColumn("score", probability)

    def nearest_examples(self, texts: pa.Array) -> pa.Array:
        """Return the id, label and cosine similarity of each text's nearest examples, nearest first."""
        terms, weights, lengths = self.tf_idf.vectors(texts)
        offsets = list_offsets(lengths)
        counts = np.zeros(len(texts), np.int64)
        results = [(np.empty(0, np.int64), np.empty(0))]
        for row in np.flatnonzero(lengths):
            row_slice = slice(offsets[row], offsets[row + 1])
            results.append(
                self.index.nearest(
                    terms[row_slice], weights[row_slice], self.neighbours
                )
            )
            counts[row] = len(results[-1][0])
        indices, cosines = map(np.concatenate, zip(*results))
        return to_lists(
            to_structs(
                doc_id=self.ids[indices], label=self.labels[indices], cosine=cosines
            ),
            counts,
        )


def extract_words_and_stems(words: TokenizedTexts) -> list[TermOccurrences]:
    """Extract lowercased words with surrounding punctuation stripped, their prefix stems, and repeated stems."""
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), PUNCTUATION)
    rows = parent_indices(words.lengths)
    term_groups = [TermOccurrences(rows, words.codes, hash_strings(normalized) << 1)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(normalized, 0, length).dictionary_encode()
        codes = stems.indices.to_numpy().take(words.codes)
        hashes = (hash_strings(stems.dictionary) + length) << 1
        term_groups += [
            TermOccurrences(rows, codes, hashes),
            TermOccurrences(
                rows, codes, hashes | REPEAT_HASH_OFFSET, only_repeats=True
            ),
        ]
    return term_groups


def fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Return the intercept and slope of a logistic regression of labels on votes, weighted by `counts`.

    Platt's label smoothing keeps the coefficients finite when the votes separate the labels perfectly.
    """
    n_positive = counts[labels == 1].sum()
    n_negative = counts[labels == 0].sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([np.ones(len(votes)), votes])
    coefficients = np.zeros(2)
    ridge = 1e-3
    for _ in range(100):
        fitted = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (counts * (fitted - targets)) + ridge * coefficients
        hessian = (
            design.T * (counts * fitted * (1 - fitted))
        ) @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max() / 2)
    return float(coefficients[0]), float(coefficients[1])


def _find_nearest_examples(model: Broadcast[ToxicityModel]) -> Column:
    return make_text_udf(
        lambda texts: model.value.nearest_examples(texts), EVIDENCE_SCHEMA
    )(F.col("text"))


def _vote(evidence: Column) -> Column:
    """Return the smoothed share of toxic neighbours, weighting each by its squared cosine similarity."""
    toxic_weight = F.aggregate(
        evidence, F.lit(0.0), lambda acc, x: acc + x["label"] * x["cosine"] ** 2
    )
    return toxic_weight / F.aggregate(
        evidence, F.lit(DOUBT), lambda acc, x: acc + x["cosine"] ** 2
    )


def _sample_index_examples(
    examples: DataFrame, term_space: DiscriminativeTermSpace, sizes: tuple[int, int]
) -> DataFrame:
    has_discriminative_term = make_text_udf(term_space.has_telling_term, "boolean")(
        F.col("text")
    )
    matched_ids = F.broadcast(
        materialize_columnar(examples.filter(has_discriminative_term).select("doc_id"))
    )
    matched_df, unmatched_df = (
        examples.join(matched_ids, "doc_id", join_type)
        for join_type in ("left_semi", "left_anti")
    )
    return limit_by_hash(matched_df, sizes[0]).union(
        limit_by_hash(unmatched_df, sizes[1])
    )


def _compute_term_statistics(examples: DataFrame) -> DataFrame:
    """Count the examples containing each `term` (`n_examples`) and how many of them have label 1 (`n_positive`)."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_text_chunks(batch["text"])
        ):
            term_groups = [
                group.counted()
                for group in extract_words_and_stems(TokenizedTexts.of(chunk["text"]))
            ]
            rows = np.concatenate([group.rows for group in term_groups])
            incidence = KeyIncidence.of(
                rows,
                np.concatenate([group.hashes[group.codes] for group in term_groups]),
            )
            positive_codes = incidence.codes[
                chunk["label"].to_numpy()[incidence.rows] == 1
            ]
            n_examples = np.bincount(incidence.codes)
            counts = {
                "n_examples": n_examples,
                "n_positive": np.bincount(positive_codes, minlength=len(n_examples)),
            }
            yield pa.record_batch({"term": incidence.keys.view(np.int64), **counts})

    partial_counts = examples.select("text", "label").mapInArrow(
        count_terms, "term long, n_examples long, n_positive long"
    )
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("n_examples", "n_positive"))
    )


def _select_discriminative_terms(examples: DataFrame) -> DataFrame:
    """Select every `term` whose toxic rate is significantly above the base rate, using a G-test.

    A repeated-stem term is kept only if its toxic rate exceeds that of the stem itself.
    """
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = (n_toxic + 1) / (n_examples + 2)
    total = F.col("n_examples")
    toxic = F.col("n_positive")

    def g_contribution(observed: Column, expected_rate: float) -> Column:
        return F.coalesce(
            observed * F.log(observed / (total * expected_rate)), F.lit(0)
        )

    g_statistic = 2 * (
        g_contribution(toxic, base_rate) + g_contribution(total - toxic, 1 - base_rate)
    )
    term_stats = _compute_term_statistics(examples).withColumn("g", g_statistic)
    significant_terms = term_stats.filter(
        (F.col("g") >= MIN_G) & (toxic >= total * max(MIN_TOXIC_SHARE, base_rate))
    )
    is_repeat = F.col("term").bitwiseAND(REPEAT_HASH_OFFSET) != 0
    toxic_rate = toxic / total
    stem_toxic_rate = F.max(F.when(is_repeat, 0).otherwise(toxic_rate)).over(
        Window.partitionBy(F.shiftright("term", 1))
    )
    adds_evidence = (~is_repeat | (toxic_rate > stem_toxic_rate)).alias("adds_evidence")
    return (
        significant_terms.select("term", adds_evidence)
        .filter("adds_evidence")
        .select("term")
    )
